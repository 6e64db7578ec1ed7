"""Spark jobs that analyze how economic releases affect currency prices."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy-based functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
