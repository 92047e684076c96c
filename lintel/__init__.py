"""Spark jobs for the house-price model lifecycle: data, training, registry, scoring and monitoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
