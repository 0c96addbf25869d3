"""Sinks: plain tables, per-batch logs, keyed topics and upsert indexes.

Nothing here deletes data.  Each write goes to a new folder; a retried batch
writes a new attempt and then a commit that names it, and readers take only the
attempt committed last, so a replay replaces the batch.  All paths are on the
shared folder of the cluster, never on a machine-local disk.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.scan import Measure, offset_block, running_scan


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                compression: str = "zstd") -> DataFrame:
    """Write ``df`` as a new Parquet table and return the table read back.

    Reading back cuts the lineage: later steps start from the written files,
    not from a recomputation.
    """
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_batch(df: DataFrame, root: str, batch_id: int,
                compression: str = "zstd") -> None:
    """Write one micro-batch under ``root/batch_id=N/attempt=<id>``.

    The attempt counts once its commit is written, and then replaces earlier
    attempts of the same batch.
    """
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").option("compression", compression).parquet(
        f"{root}/batch_id={batch_id}/attempt={attempt}")
    (df.sparkSession.range(1, numPartitions=1)
     .select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt"),
             F.lit(time.time_ns()).alias("committed"))
     .write.mode("errorifexists").parquet(f"{root}/commits/{attempt}"))


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """The rows of all batches written by :func:`write_batch`, of one attempt each.

    With ``schema`` (the rows' columns), a sink that has written nothing yet
    reads as an empty table instead of failing.
    """
    reader = spark.read.option("basePath", root)
    if schema:
        reader = reader.schema(schema + ", batch_id bigint, attempt string")
    try:
        commits = spark.read.schema("batch_id bigint, attempt string, committed bigint").parquet(f"{root}/commits/*")
    except AnalysisException as err:
        if schema is None or "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema + ", batch_id bigint")
    valid = commits.groupBy("batch_id").agg(F.max_by("attempt", "committed").alias("attempt"))
    rows = reader.parquet(f"{root}/batch_id=*/attempt=*")
    return (rows.withColumn("batch_id", F.col("batch_id").cast("bigint"))
            .join(valid, ["batch_id", "attempt"], "left_semi").select(*rows.drop("attempt").columns))


def topic_sink(records: DataFrame, path: str, partitions: int,
               order: tuple[str, str] = ("partition", "offset"),
               compression: str = "zstd") -> DataFrame:
    """Append records to a new topic of ``partitions`` partitions.

    Equal keys go to the same partition (a hash of the key), and within a
    partition new offsets follow the input order, so each key keeps its
    order.  Records without a key are spread by a hash of their input
    position.  Offsets are dense per output partition; they are assigned by a
    block scan, not by one task per output partition; repeated deliveries
    (identical rows) are dropped there.  Returns the written topic.
    """
    out_part = F.pmod(F.when(F.col("key").isNull(), F.xxhash64(F.col(order[0]), F.col(order[1])))
                      .otherwise(F.xxhash64(F.col("key"))), F.lit(partitions)).cast("int")
    staged = (records.withColumn("_out_partition", out_part)
              .withColumnRenamed(order[0], "_in_partition")
              .withColumnRenamed(order[1], "_in_offset"))
    numbered = running_scan(
        staged, ["_out_partition"], ["_in_partition", "_in_offset"],
        offset_block("_in_partition", "_in_offset"),
        [Measure("_n", "count", F.lit(1))])
    out = numbered.select(
        "key", "value",
        F.col("_out_partition").alias("partition"),
        (F.col("_n") - 1).alias("offset"))
    return write_table(out, path, compression=compression)
