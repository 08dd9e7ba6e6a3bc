"""Corpus preparation for language model training: scoring, filtering, deduplication, mixing and tokenization.

Throughout the package, words are delimited by ASCII whitespace (space and control characters 9 to 13).
"""

from pyspark import cloudpickle

import clickloom

# Pickle task functions by value so that executors need numpy, pandas and pyarrow, but not this library.
cloudpickle.register_pickle_by_value(clickloom)
