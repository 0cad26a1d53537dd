"""Apache Spark warehouse jobs that join point-of-sale transactions to daily search interest."""

from tillhouse.config import ELT, ETL, Conventions, LabelRule
from tillhouse.errors import ConstraintError, InputError
from tillhouse.sources.lake import Lake

__all__ = [
    "ELT",
    "ETL",
    "ConstraintError",
    "Conventions",
    "InputError",
    "LabelRule",
    "Lake",
]
