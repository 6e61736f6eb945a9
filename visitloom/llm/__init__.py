"""Operators that prepare text corpora for training language models.

Each operator is a DataFrame transformation in its own module. ``queries`` applies them to the
tables in a corpus directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
