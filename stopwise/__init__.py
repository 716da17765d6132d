"""Stopwise: a PySpark warehouse and analytics library for public-transit schedules (GTFS static)."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so that this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
