"""Prepare a text corpus for language-model training.

The operators take a table of documents with an integer ``doc_id`` and a ``text`` column. Other
columns may have any names: reports ignore them, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
