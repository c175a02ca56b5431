"""Operators that prepare text for training language models.

Input columns are read by name: ``doc_id`` and ``text`` for documents, ``vec_id`` and ``embedding``
for vectors, ``page_id``, ``url`` and ``html`` for pages. Nothing else in the library depends on
these operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
