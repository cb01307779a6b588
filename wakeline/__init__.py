"""Vessel-traffic analytics over ship position reports, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the package's task code by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
