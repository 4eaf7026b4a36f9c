"""Prepare a text corpus for language model training: identify, score, deduplicate, clean, mix and format it.

Operators take a DataFrame with `doc_id` and `text`. They read no other columns, so extra columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy and Arrow but do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
