"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Documents are DataFrames with the columns ``doc_id`` (bigint) and ``text``. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value, so executors don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
