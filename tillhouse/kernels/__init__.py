"""NumPy kernels that run inside Spark tasks. Callers are responsible for bounding the input size.

Kernels are pickled by value with the task, so the package need not be installed on the executors.
For this to work, they must not import any tillhouse module outside this subpackage.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
