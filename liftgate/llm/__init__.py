"""Text corpus preprocessing for language-model training.

The operators take a DataFrame of documents with a ``text`` column and, where documents are compared
with each other, an integer ``doc_id``. Unless documented otherwise, an operator treats null text as
empty, preserves the other input columns, and overwrites any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
