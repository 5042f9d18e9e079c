"""Gait-symmetry analytics on Spark, from accelerometers worn on the left and the right foot."""

import sys

from pyspark import cloudpickle

from evenstep.settings import STANDARD, WHOLE_WALK, Protocol

# Pickle the NumPy kernels by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["STANDARD", "WHOLE_WALK", "Protocol"]
