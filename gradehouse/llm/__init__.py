"""Text preprocessing for language model training: filtering, deduplication, privacy and mixing.

Operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text`` column.
Operators that return documents preserve all other columns regardless of name; those that return
a report ignore them. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
