"""Forecast many related time series at once with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors
# need NumPy and PyArrow but not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
