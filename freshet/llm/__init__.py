"""Operators that prepare a text corpus for training a language model.

They take documents with `doc_id` and `text` columns. Nothing else in the library imports them.

All operators process texts of any length without truncation and return empty output for empty
input. Unused columns are ignored or passed through unchanged, regardless of column name.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value, so executors need only NumPy, pandas and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
