"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames; ``jobs``
applies them to the tables of a folder.  Nothing outside this package imports it.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Tasks carry the package's functions with them, so executors need not have it installed.
register_pickle_by_value(sys.modules[__name__])
