"""Customer, marketing and retail analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so that helpers used in Python tasks are serialized with the task and executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
