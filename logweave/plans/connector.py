"""Posts of the connector feed, appended to the live post topic in that topic's format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.jsonvalues import json_has, json_kind, json_text, with_column, with_json
from logweave.operators.scan import Measure, offset_block, running_scan
from logweave.plans import tweets
from logweave.session import run_dir
from logweave.sources.kafka import write_kafka
from logweave.sources.resumable import NamedReader
from logweave.sources.sinks import read_batches, write_batch
from logweave.sources.topics import RECORD_COLUMNS, distinct_records, read_topic, utf8

TOPIC = "connect_feed"
PARTITIONS = 6
# Connector records per appended batch.
READER_CAP = 100_000


def as_posts(records: DataFrame) -> DataFrame:
    """Connector records as posts: source position, ``timestamp``, JSON ``value``, and ``error`` for what isn't a post.

    A post is an object with a schema, and a payload object with an integer Id.
    Fields keep their JSON values; missing ones are null.
    """
    parsed = with_json(records, utf8("value"), "_v")
    v = F.col("_v")

    def is_object(path: str) -> Column:
        return F.coalesce(json_kind(v, path).startswith("OBJECT"), F.lit(False))

    error = (F.when(F.col("value").isNull(), "null value").when(v.isNull(), "malformed json")
             .when(~F.coalesce(json_has(v, "$.schema"), F.lit(False)), "no schema").when(~is_object("$.payload"), "payload is not an object")
             .when(~F.coalesce(json_kind(v, "$.payload.Id").isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit(False)), "no integer Id"))

    def field(path: str) -> Column:
        return F.try_variant_get(v, f"$.payload.{path}", "variant")

    user = F.struct(field("User.Id").alias("id"), field("User.ScreenName").alias("screen_name"),
                    field("User.FollowersCount").alias("followers_count"))
    post = F.struct(
        field("Id").alias("id"), json_text(v, "$.payload.Id").alias("id_str"), field("Text").alias("text"), field("Lang").alias("lang"),
        json_text(v, "$.payload.CreatedAt").alias("timestamp_ms"), F.struct(field("Hashtags").alias("hashtags")).alias("entities"),
        F.when(is_object("$.payload.User"), user).alias("user"))
    return with_column(parsed, "error", error).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "timestamp", "error",
        F.when(F.col("error").isNull(), F.to_json(post, {"ignoreNullFields": "false"})).alias("value"))


class PostTopic:
    """A topic kept as batches under ``root``, to which records can be appended again and again.

    The last offset of each partition is kept beside every batch.  A batch written
    again under its id replaces the first attempt and gets the same offsets.
    """

    def __init__(self, spark: SparkSession, root: str, partitions: int = PARTITIONS):
        self.spark, self.root, self.partitions = spark, root, partitions

    def _close(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{self.root}/records", batch_id)
        written = read_batches(self.spark, f"{self.root}/records").where(F.col("batch_id") == batch_id)
        write_batch(written.groupBy("partition").agg(F.max("offset").alias("last")).coalesce(1), f"{self.root}/ends", batch_id)

    def start(self, records: DataFrame) -> None:
        """Begin with a copy of ``records``, which keep their places."""
        none = F.lit(None)
        self._close(distinct_records(records, *RECORD_COLUMNS).select(
            *RECORD_COLUMNS, none.cast("int").alias("source_partition"), none.cast("long").alias("source_offset")), 0)

    def append(self, posts: DataFrame, batch_id: int) -> None:
        """Add ``posts`` behind the last offsets, in source order, as batch ``batch_id`` (from 1)."""
        ends = read_batches(self.spark, f"{self.root}/ends", "partition int, last long").where(F.col("batch_id") < batch_id)
        source = ["source_partition", "source_offset"]
        dealt = posts.withColumn("partition", F.pmod(F.xxhash64(*source), F.lit(self.partitions)).cast("int"))
        numbered = running_scan(dealt, ["partition"], source, offset_block(*source), [Measure("_n", "count", F.lit(1))])
        self._close(numbered.join(ends.groupBy("partition").agg(F.max("last").alias("last")), "partition", "left").select(
            F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit(tweets.TOPIC).alias("topic"),
            "partition", (F.coalesce("last", F.lit(-1)) + F.col("_n")).alias("offset"), "timestamp", *source), batch_id)

    def read(self) -> DataFrame:
        """All records, with the source position of appended ones."""
        return read_batches(self.spark, f"{self.root}/records").drop("batch_id")


def append_posts(reader: NamedReader, records: DataFrame, topic: PostTopic, servers: str | None = None) -> int:
    """Append the connector records that ``reader`` hasn't had yet; returns how many it went through.

    Call it again as records arrive.  What isn't a post is set aside with its reason.
    With ``servers``, posts go to the topic of that name on a Kafka cluster instead;
    a stop between sending a batch and committing it then sends that batch again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        found = as_posts(batch)
        write_batch(found.where(F.col("error").isNotNull()).drop("value"), f"{topic.root}/rejects", batch_id)
        posts = found.where(F.col("error").isNull()).drop("error")
        if servers:
            write_kafka(posts.select(F.lit(None).cast("string").alias("key"), "value"), servers, tweets.TOPIC)
        else:
            topic.append(posts, batch_id + 1)

    return reader.run(records, write)


def append_connector_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The post topic continued with the connector feed's posts; returns the appended records."""
    root = run_dir(spark, "append_connector_posts")
    topic = PostTopic(spark, f"{root}/topic")
    topic.start(read_topic(spark, source_dir, tweets.TOPIC))
    append_posts(NamedReader(spark, f"{root}/readers", "connector", READER_CAP), read_topic(spark, source_dir, TOPIC), topic)
    return topic.read().where(F.col("source_offset").isNotNull()).select(
        "source_partition", "source_offset", "partition", "offset", utf8("value").alias("value"))
