"""Preparing text corpora for language-model training: filtering, deduplication, archiving and packing."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the numeric libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
