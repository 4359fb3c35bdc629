"""Text corpus and embedding preprocessing for language model training.

Spark handles partitioning, joins and aggregation. Steps with no built-in Spark function run in
NumPy on size-bounded Arrow batches. Nothing else in the library depends on this package.

Document operators take a DataFrame with ``doc_id`` and ``text`` and return every row with
additional columns. An added column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
