"""Operators that prepare a text corpus for training a language model.

Each module defines one operator's Spark plan. ``kernels`` contains the array computations that run
inside tasks, and ``jobs`` applies the operators to a directory of tables.

An operator that adds columns overwrites input columns with the same names, as ``withColumn`` does,
and passes all other columns through regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
