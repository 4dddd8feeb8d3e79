"""Text corpus preparation for LLM training: filtering, deduplication, data mixing and sequence packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
