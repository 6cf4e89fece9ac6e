"""Batch and streaming Spark jobs to fetch, validate, aggregate and map weather-station data."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the few functions that run in Python workers by value, so the package only has to be
# installed where the application is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
