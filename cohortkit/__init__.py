"""Member analytics for health plans on Spark: feature marts, screening, models and work lists."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that executors can run the NumPy helpers without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
