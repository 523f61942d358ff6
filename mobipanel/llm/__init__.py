"""Operators that prepare large text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Tasks get these functions with their code, so executors need not have the
# library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
