"""Operators that prepare text and embedding corpora for language-model training.

Each module holds one operator as DataFrame functions; ``queries`` applies
them to the tables of one folder with production parameters.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so executors need no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
