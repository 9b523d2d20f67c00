"""Spark pipelines that ingest a transit departure feed and model it as analytics tables."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
