"""Prepare training data from a raw corpus: filtering, deduplication, search and tokenization.

Operators read the ``doc_id`` (integer) and ``text`` columns unless documented otherwise.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
