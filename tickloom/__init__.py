"""Spark jobs that ingest a stock-trade feed, maintain its search index and model minute bars."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
