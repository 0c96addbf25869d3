"""Appending connector posts to a live topic, and the author index.

All records, names and posts are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from logweave.plans import connector
from logweave.sources.resumable import NamedReader
from logweave.sources.topics import read_topic_stream
from logweave.sources.upserts import read_index, upsert_batch
from logweave.streaming import authors
from logweave.streaming.runner import run
from tests.conftest import record_rows


def envelope(payload) -> str:
    return json.dumps({"schema": {"type": "struct"}, "payload": payload})


def feed(first: int, count: int) -> list:
    user = {"Id": 7, "ScreenName": "anna", "FollowersCount": None}
    return [(None, envelope({"Id": n % 9, "Text": f"post {n} é", "CreatedAt": 1000 + n, "Lang": "en", "Hashtags": ["a"], "User": user}), 0, n)
            for n in range(first, first + count)]


def test_posts_take_the_topics_format(records):
    rows = [(None, envelope({"Id": 5, "Text": "hi"}), 0, 1), (None, envelope({"Id": "5"}), 0, 2), (None, None, 0, 3), (None, "{", 0, 4),
            (None, '{"payload":{"Id":1}}', 0, 5), (None, envelope(3), 0, 6), *feed(7, 1)]
    out = {r.source_offset: (json.loads(r.value or "null"), r.error) for r in connector.as_posts(records(rows)).collect()}
    assert out[1] == ({"id": 5, "id_str": "5", "text": "hi", "lang": None, "timestamp_ms": None, "entities": {"hashtags": None},
                       "user": None}, None)
    assert [out[k][1] for k in range(2, 7)] == ["no integer Id", "null value", "malformed json", "no schema", "payload is not an object"]
    assert out[7][0] == {"id": 7, "id_str": "7", "text": "post 7 é", "lang": "en", "timestamp_ms": "1007", "entities": {"hashtags": ["a"]},
                         "user": {"id": 7, "screen_name": "anna", "followers_count": None}}


def test_appending_goes_on_behind_what_is_there(spark, records, tmp_path):
    topic = connector.PostTopic(spark, str(tmp_path / "topic"), partitions=2)
    old = records([(None, "old", 0, 5), (None, "old", 0, 5), (None, "older", 1, 70)])
    topic.start(old)
    reader = NamedReader(spark, str(tmp_path / "readers"), "connector", cap=8)
    rows = [*feed(0, 20), (None, "no post", 0, 99)]
    assert connector.append_posts(reader, records(rows + rows[:3]), topic) == 21
    first = {tuple(r) for r in topic.read().collect()}
    assert connector.append_posts(reader, records(rows), topic) == 0
    # A stop after writing and before the commit: the same batch is written again.
    more = connector.as_posts(records(feed(200, 8))).drop("error")
    topic.append(more, 9)
    once = {tuple(r) for r in topic.read().collect()}
    topic.append(more, 9)
    out = topic.read()
    assert first < once == {tuple(r) for r in out.collect()} and out.count() == 2 + 20 + 8
    assert out.select("partition", "offset").distinct().count() == 30
    new = out.where("source_offset is not null").groupBy("partition").agg(F.min("offset")).collect()
    assert {r[0]: r[1] for r in new} == {0: 6, 1: 71}


def post(author, name: str, post_id, followers=1) -> str:
    return json.dumps({"id_str": post_id, "user": {"id_str": author, "name": name, "screen_name": None, "followers_count": followers}})


@pytest.fixture
def post_files(spark, tmp_path):
    def add(name: str, rows: list) -> str:
        from logweave.sources.topics import RECORD_SCHEMA

        spark.createDataFrame(record_rows(rows), RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        return str(tmp_path / "feed")
    return add


def test_author_index_over_batches_restarts_and_refusals(spark, tmp_path, post_files):
    folder = post_files("a", [(None, post("1", "Ann", "p1"), 0, 10), (None, post(2, "Bo", "p2", "12.9"), 0, 11), (None, "{}", 0, 12)])
    refuse, sent = [False], []

    def write(documents, batch_id) -> int:
        if refuse[0]:
            return 1
        sent.append(documents.count())
        upsert_batch(documents.withColumn("version", F.lit(batch_id)), str(tmp_path / "index"), batch_id, "id", ["version"])
        return 0

    def update() -> dict:
        run(authors.author_query(read_topic_stream(spark, folder, max_files_per_trigger=1), str(tmp_path / "state"), write))
        return {r.id: (r.posts, r.name, r.followers_count) for r in read_index(spark, str(tmp_path / "index"), "id", ["version"]).collect()}

    assert update() == {"1": (1, "Ann", 1), "2": (1, "Bo", 12)}
    # Late and repeated: an older record of another post, and a copy.
    post_files("b", [(None, post("1", "Old Ann", "p0"), 0, 3), (None, post("1", "Ann", "p1"), 0, 10)])
    refuse[0] = True
    with pytest.raises(Exception, match="refused 1 documents"):
        update()
    refuse[0] = False
    assert update() == {"1": (2, "Ann", 1), "2": (1, "Bo", 12)}
    post_files("c", [(None, "no post", 0, 50)])
    assert update() == {"1": (2, "Ann", 1), "2": (1, "Bo", 12)} and sent == [2, 1]


def test_documents_go_out_in_requests(spark):
    documents = spark.range(25).select(F.col("id").cast("string").alias("id"))
    write = authors.request_writer(lambda request: [d for d in request if len(request) > 4 or d["id"] == "7"], size=4)
    assert write(documents, 0) == 1
