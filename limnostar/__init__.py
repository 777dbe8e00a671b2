"""Spark jobs that load, audit, summarise and model surface-water monitoring data."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value, so executors need NumPy and Arrow installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
