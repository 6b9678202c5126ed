"""Corpus preparation for language model training: filtering, deduplication and tokenization.

A document table has ``doc_id`` and ``text`` columns. Reporting operators return one row per input
row and read no other columns, so additional columns may have any name. Filtering operators return
the retained rows with all their columns. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
