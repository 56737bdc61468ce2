"""Speaker identification for large archives of recorded meetings, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few Python helpers that run inside tasks, so executors need NumPy, pandas
# and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
