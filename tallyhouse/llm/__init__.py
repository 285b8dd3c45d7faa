"""Operators that prepare a text corpus for language model training.

Each operator reads only its documented columns, so additional columns can have any name. Operators
that compare rows identify them by ID: rows with a null ID are dropped, and rows that share an ID
are treated as duplicates.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
