"""NumPy and Arrow kernels for the corpus operators, always applied to bounded-size chunks of data.

Kernels are pickled by value with each task, so the package need not be installed on the executors. For this
to work, these modules may import each other but must not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
