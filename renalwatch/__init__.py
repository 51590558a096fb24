"""Medication-safety analytics on Spark: nephrotoxin exposure, kidney injury,
creatinine monitoring, vancomycin stewardship, outcomes and staging."""

import sys

from pyspark import cloudpickle

from renalwatch.config import DEFAULT, Params
from renalwatch.relations import Relations
from renalwatch.sources.reader import Sources

__all__ = ["DEFAULT", "Params", "Relations", "Sources"]

# Functions that run on executors travel with their code, so executors need no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
