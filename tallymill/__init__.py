"""Batch and streaming analytics on Spark for logs, text, orders, baskets and graphs."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task functions and their helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
