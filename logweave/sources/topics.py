"""Topic tables in the record schema.

A topic is stored as a Parquet table whose rows are records: ``key`` and
``value`` as bytes (either may be null), ``topic``, ``partition``, ``offset``
and the producer ``timestamp``.  A Kafka topic read with
``spark.read.format("kafka")`` has the same columns, so every job here runs on
either; only the Parquet form is exercised by the tests.

Upstream delivery is at least once: a record may appear several times, each
copy identical and with the same (partition, offset).  Jobs whose result
depends on multiplicity (counts, sums, changelogs) remove copies with
:func:`distinct_records`; jobs that only keep the latest record per key do not
need to, because copies of the latest record are the same record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def topic_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_topic(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Batch read of one topic table from a folder of topic tables."""
    return spark.read.schema(RECORD_SCHEMA).parquet(topic_path(source_dir, table))


def read_topic_stream(spark: SparkSession, path: str, table: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic stored as Parquet files under ``path``.

    With ``table`` set, the stream reads ``<path>/<table>.parquet``, whether
    that is one file or a folder of part files, so a folder of several topic
    tables feeds one stream per topic.  Each micro-batch takes new files;
    ``max_files_per_trigger`` bounds a batch.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if table is not None:
        return reader.parquet(f"{topic_path(path, table)}*")
    return reader.parquet(path)


def utf8(col: str | Column) -> Column:
    """Bytes decoded as UTF-8 text; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def decoded(df: DataFrame) -> DataFrame:
    """Records with key and value as text."""
    return df.withColumn("key", utf8("key")).withColumn("value", utf8("value"))


def distinct_records(df: DataFrame, *columns: str) -> DataFrame:
    """One row per record, given the columns a job needs.

    Copies of a record are identical rows, so a ``distinct`` over any
    projection that keeps ``partition`` and ``offset`` removes exactly the
    repeated deliveries.  It plans as a hash aggregate with a map-side partial
    step, and the projection keeps the shuffle to the needed columns.
    """
    cols = list(columns) or list(df.columns)
    for c in ("partition", "offset"):
        if c not in cols:
            cols.append(c)
    return df.select(*cols).distinct()


def spread(records: DataFrame, fan_out: int = 8) -> DataFrame:
    """Spread a topic read by (partition, offset) when it has too few input splits.

    Decoding JSON is the costly step of several jobs and runs where the scan
    runs.  A topic stored as a few large row groups gives a few scan tasks,
    so then the records are hash-partitioned by (partition, offset) first; a
    later de-duplication on those columns reuses this partitioning, so no
    shuffle is added.  A topic with many splits is left alone, and each
    split fans out to at most ``fan_out`` tasks, so a small table on a large
    cluster does not turn into thousands of tiny tasks.
    """
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    splits = records.rdd.getNumPartitions()
    if splits >= parallelism:
        return records
    return records.repartition(min(parallelism, fan_out * max(splits, 1)), "partition", "offset")


def topic_scan(records: DataFrame) -> DataFrame:
    """A whole topic from the earliest offset, decoded, each record once."""
    return decoded(distinct_records(records, *RECORD_COLUMNS)).select(*RECORD_COLUMNS)


def offset_range_scan(records: DataFrame, partition: int, start_offset: int,
                      n: int) -> DataFrame:
    """The first ``n`` records of one partition at or after ``start_offset``.

    Offsets have gaps, so the range is found by rank, not arithmetic.  The
    partition and offset predicates reach the Parquet scan; a ``dense_rank``
    limit is applied per input split before the shuffle (a partial window
    group limit), so only about ``n`` rows per split move, whatever the size
    of the partition.  Copies share a rank and are dropped at the end.
    """
    w = Window.partitionBy("partition").orderBy("offset")
    head = (records
            .where((F.col("partition") == F.lit(partition))
                   & (F.col("offset") >= F.lit(start_offset)))
            .withColumn("_rank", F.dense_rank().over(w))
            .where(F.col("_rank") <= F.lit(n))
            .drop("_rank"))
    return decoded(head.select("key", "value", "partition", "offset", "timestamp")
                   .distinct()).orderBy("offset")


def partition_audit(records: DataFrame) -> DataFrame:
    """What landed in each (topic, partition).

    records: distinct offsets; copies: rows beyond the first per offset;
    first/last offset; missing: gaps inside the offset range; latest time.
    The first aggregate is keyed by offset (evenly spread); the second by
    (topic, partition) and runs on one row per offset.
    """
    per_offset = (records.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("_rows"),
                       F.max("timestamp").alias("_ts")))
    out = (per_offset.groupBy("topic", "partition")
           .agg(F.count(F.lit(1)).alias("records"),
                F.sum(F.col("_rows") - 1).alias("copies"),
                F.min("offset").alias("first_offset"),
                F.max("offset").alias("last_offset"),
                F.max("_ts").alias("last_timestamp")))
    return out.select(
        "topic", "partition", "records", F.col("copies").cast("bigint").alias("copies"),
        "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        "last_timestamp")
