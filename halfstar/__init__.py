"""Rating analytics and rating prediction on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the few NumPy kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
