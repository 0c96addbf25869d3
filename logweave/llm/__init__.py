"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface, and beside it the job
that applies the operator to a folder of tables (``documents``, ``benchmark``,
``labels``).  Operators take and return DataFrames; intermediate tables go to
the shared folder named by ``spark.checkpoint.dir``.
"""
