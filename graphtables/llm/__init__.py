"""Operators that prepare a text corpus for language-model training.

Every operator takes a DataFrame with `doc_id` and `text` (or `vec_id` and `embedding`) and reads
no other column, so extra columns never cause name collisions. Empty input gives an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
