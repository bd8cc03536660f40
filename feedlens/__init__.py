"""Load public-health JSON feeds into typed, audited tables and analyse them with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run in Python workers are serialised with their tasks.
# The package then only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
