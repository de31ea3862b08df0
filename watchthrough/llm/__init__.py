"""Preparation of text corpora for training language models: filtering, deduplication, scoring and packing."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, Arrow and the tokenizers installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
