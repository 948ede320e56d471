"""Rank non-coding RNA drug targets from cohort files and published evidence using Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
