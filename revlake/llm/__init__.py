"""Text corpus preparation for language model training: extraction, scoring, deduplication, mixing and sharding.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and return a DataFrame. Both
columns may contain nulls and duplicates. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
