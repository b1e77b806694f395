"""Policy and planning analytics over transaction records and time-series panels, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run on executors are serialized with the task.
# Executors need NumPy, pandas and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
