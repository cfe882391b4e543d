"""Prepare a text corpus for training language models: filters, scans, tokenization and training files.

Operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its dependencies installed, not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
