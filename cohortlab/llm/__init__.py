"""Operators that turn raw documents, pages and conversations into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Other columns may have any name: operators either
ignore them or pass them through unchanged. Rows with a null id cannot be referenced in a result, so every operator
that compares rows with each other drops them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
