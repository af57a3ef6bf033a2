"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with a `text` column, plus `doc_id` if it compares documents. Other columns
pass through unchanged, unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
