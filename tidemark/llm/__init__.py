"""Preparation of text corpora for language-model training, one module for each operation."""

import sys

from pyspark import cloudpickle

# Functions that run on the executors travel with their tasks, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
