"""Operators that turn a raw text corpus into training data for language models.

Operators take document DataFrames with ``doc_id`` and ``text`` columns. ``jobs`` applies each one to
the tables in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
