"""Payment-risk analytics on Spark: validation, features, models, monitoring and privacy."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the NumPy code used in tasks is serialized with them and executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
