"""Restaurant, pizza delivery and subscription analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code is shipped with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
