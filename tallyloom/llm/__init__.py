"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need
# Python's public packages only, not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
