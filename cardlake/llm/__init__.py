"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Other columns are passed
through or ignored regardless of name, except that a column with the same name as an output column is overwritten.
Operators that process text in Python decode invalid UTF-8 as U+FFFD and leave the original text unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
