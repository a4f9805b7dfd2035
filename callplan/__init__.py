"""Build a conflict-free weekly call plan from a log of sales calls, using Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the UDFs by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
