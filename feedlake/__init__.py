"""A Spark lakehouse and recommender for the listing feeds of a link-sharing site."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle helpers that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
