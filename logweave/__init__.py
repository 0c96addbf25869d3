"""logweave: keyed event streams and changelog tables on Spark.

Topics are tables in the record schema (key, value, topic, partition, offset,
timestamp).  Jobs fold streams into tables (counts, balances, latest values),
turn tables back into changelogs, enrich events from lookup tables and write
results through restart-safe sinks, in batch and in Structured Streaming.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run in Python workers (per-key streaming
# state, ordered folds) are shipped with the task by value, so executors do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
