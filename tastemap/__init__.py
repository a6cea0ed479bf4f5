"""Spark jobs that build recommendations from user-item ratings.

``operators`` transform DataFrames, ``sources`` read and write them, ``plans`` and ``streaming``
compose both into end-to-end jobs, and ``queries`` run those jobs on a directory of standard tables.
"""

import sys

from pyspark import cloudpickle

# Serialize the NumPy kernels with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
