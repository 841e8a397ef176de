"""Text and embedding preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. A *word* is a
run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
