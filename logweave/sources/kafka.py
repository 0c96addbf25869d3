"""Topics on a Kafka cluster, with the same record columns as the Parquet form.

Spark's Kafka source yields key, value, topic, partition, offset and
timestamp (plus timestampType), so every job in this package accepts its
output unchanged.  These helpers need the Spark Kafka connector on the
classpath; the test environment has none, so this path is not exercised by
the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.sources.topics import RECORD_COLUMNS


def read_kafka(spark: SparkSession, servers: str, topic: str,
               options: dict[str, str] | None = None) -> DataFrame:
    """A whole topic from the earliest offset, as a batch."""
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_COLUMNS)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None,
                      options: dict[str, str] | None = None) -> DataFrame:
    """A topic as a stream from the earliest offset; a batch holds at most
    ``max_offsets_per_trigger`` records."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_COLUMNS)


def write_kafka(records: DataFrame, servers: str, topic: str,
                compression: str = "snappy") -> None:
    """Append records (key and value as text or bytes) to a topic.

    The producer is idempotent with all replicas acknowledging, so retries
    of a send do not duplicate it.  Equal keys land in the same partition.
    """
    (records.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
     .option("kafka.compression.type", compression).option("kafka.acks", "all")
     .option("kafka.enable.idempotence", "true").save())
