"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and returns a DataFrame. Operators that add columns preserve the
input's rows and other columns, and overwrite any existing column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need only the third-party packages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
