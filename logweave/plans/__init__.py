"""End-to-end batch jobs over a folder of topic tables.

Each job takes the session and the folder holding the topic tables
(``<folder>/<topic>.parquet``) and returns a DataFrame.  Jobs that publish
results write them under the shared folder (``spark.checkpoint.dir``) and
return what they wrote.
"""
