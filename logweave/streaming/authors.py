"""An index of post authors, kept current from the post stream through a caller's bulk writer."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions.jsonvalues import json_text
from logweave.operators.payloads import post_followers, post_id
from logweave.plans.tweets import ORDER, TOPIC, posts
from logweave.session import run_dir
from logweave.sources.sinks import read_batches, write_batch
from logweave.sources.topics import read_topic_stream
from logweave.sources.upserts import read_index, upsert_batch
from logweave.streaming.runner import run

DOCUMENT = "id string, posts bigint, name string, screen_name string, followers_count bigint"
# Documents in one request to an index.
REQUEST = 1000

# Writes whole documents by id for a batch number; returns how many the index refused.
BulkWriter = Callable[[DataFrame, int], int]


def request_writer(send: Callable[[list[dict]], list], size: int = REQUEST) -> BulkWriter:
    """A bulk writer from a function that sends up to ``size`` documents and returns the refused ones.

    ``send`` runs in the tasks that hold the documents, and must be picklable.
    """
    def write(documents: DataFrame, batch_id: int) -> int:
        def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, batch.num_rows, size):
                    refused = send(batch.slice(first, size).to_pylist())
                    yield pa.RecordBatch.from_arrays([pa.array(["refused"] * len(refused), pa.string())], names=["state"])

        return documents.mapInArrow(deliver, "state string").count()

    return write


def authored(records: DataFrame) -> DataFrame:
    """Per author and post of ``records``, the author's data in the latest of them."""
    v = F.col("_v")
    data = F.struct(*ORDER, json_text(v, "$.user.name").alias("name"), json_text(v, "$.user.screen_name").alias("screen_name"),
                    F.coalesce(post_followers(v).try_cast("bigint"), F.lit(0)).alias("followers_count"))
    rows = posts(records).select(post_id(v, "$.user.id_str").alias("id"), post_id(v).alias("post"), data.alias("data"))
    return rows.where("id is not null and post is not null").groupBy("id", "post").agg(F.max("data").alias("data"))


def author_query(records: DataFrame, root: str, write: BulkWriter, every: str | None = None) -> StreamingQuery:
    """Send the documents of all authors that a batch mentions, until the stream is used up.

    With ``every`` (such as "1 minute") the query runs until it is stopped.  Each
    batch is added to a table of authors and posts, from which the documents
    follow, so neither late nor repeated records mislead them.  That table is read
    once a batch: with many posts, let a batch have many records.  A refused
    document fails the batch, which runs again on restart.
    """
    spark = records.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        found = authored(batch).persist()
        try:
            if found.isEmpty():
                return
            write_batch(found, f"{root}/posts", batch_id)
            known = read_batches(spark, f"{root}/posts").join(found.select("id").distinct(), "id", "left_semi")
            per_post = known.groupBy("id", "post").agg(F.max("data").alias("data"))
            documents = per_post.groupBy("id").agg(F.count(F.lit(1)).alias("posts"), F.max("data").alias("data")).select(
                "id", "posts", "data.name", "data.screen_name", "data.followers_count")
            refused = write(documents, batch_id)
            if refused:
                raise RuntimeError(f"the index refused {refused} documents of batch {batch_id}")
        finally:
            found.unpersist()

    writer = records.writeStream.foreachBatch(update).option("checkpointLocation", f"{root}/checkpoint")
    return writer.trigger(**({"processingTime": every} if every else {"availableNow": True})).start()


def author_index(spark: SparkSession, source_dir: str, files_per_batch: int = 100) -> DataFrame:
    """The index of post authors, written to the shared folder in batches of ``files_per_batch`` topic files."""
    root = run_dir(spark, "author_index")

    def write(documents: DataFrame, batch_id: int) -> int:
        upsert_batch(documents.withColumn("version", F.lit(batch_id).cast("bigint")), f"{root}/index", batch_id, "id", ["version"])
        return 0

    run(author_query(read_topic_stream(spark, source_dir, TOPIC, files_per_batch), root, write))
    index = read_index(spark, f"{root}/index", "id", ["version"], schema=DOCUMENT + ", version bigint")
    return index.drop("version")


# DuckDB SQL computing the same results, used by the tests as an independent
# check.
AUTHOR_INDEX_SQL = r"""
WITH parsed AS (
  SELECT timestamp, partition, "offset", decode(value)::JSON AS js FROM tweet_feed WHERE json_valid(decode(value))
), posts AS (
  SELECT *, js->>'$.user.id_str' AS id, js->>'$.id_str' AS post, js->>'$.user.followers_count' AS followers FROM parsed
  WHERE json_type(js, '$.id_str') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(js, '$.user.id_str') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
), counts AS (SELECT id, count(DISTINCT post) AS posts FROM posts GROUP BY id)
SELECT id, posts, js->>'$.user.name' AS name, js->>'$.user.screen_name' AS screen_name,
       coalesce(CAST(trunc(try_cast(followers AS DOUBLE)) AS BIGINT), 0) AS followers_count
FROM posts p JOIN counts USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1
"""
