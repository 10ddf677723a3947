"""Spark jobs that track data center locations, nearby populations and land cover change."""

import sys

from pyspark import cloudpickle

# Serialize Arrow UDFs by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
