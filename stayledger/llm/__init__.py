"""Text corpus preparation for language model training: filtering, deduplication, tokenisation and packing.

Operators take DataFrames with at least ``doc_id`` and ``text`` columns. Unless documented otherwise, each row is
a separate document even if its id is null or duplicated, null text is treated as empty, other columns are never
read, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
