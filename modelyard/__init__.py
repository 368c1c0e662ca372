"""Spark data processing jobs for machine-learning workflows.

The package registers itself for pickling by value, so the few helpers that run in Python
workers are serialised with their tasks and the package doesn't need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

cloudpickle.register_pickle_by_value(sys.modules[__name__])
