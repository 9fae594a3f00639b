"""NumPy and Arrow kernels that process one graph block per task; see `plans.packed`."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
