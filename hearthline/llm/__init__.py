"""Corpus preprocessing for language model training.

The operators take DataFrames with `doc_id` and `text` columns. `jobs` applies them to a table directory. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
