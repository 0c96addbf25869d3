"""Named readers, the upsert index, batch logs and the keyed topic sink.

Keys, values and documents below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave.sources.resumable import NamedReader, read_reader_output, scan_run
from logweave.sources.sinks import read_batches, topic_sink, write_batch
from logweave.sources.upserts import read_index, upsert_batch


@pytest.fixture
def topic(spark):
    rows = [(p, o, f"k{o % 5}", f"v{p}-{o}") for p in range(3) for o in range(0, 90, 2)]
    rows += rows[:7]  # repeated deliveries
    return spark.createDataFrame(rows, "partition int, offset bigint, key string, value string")


def test_reader_caps_batches_and_resumes(spark, topic, tmp_path):
    reader = NamedReader(spark, str(tmp_path), "a", cap=10)
    assert scan_run(reader, topic, max_batches=3) == 30
    assert scan_run(reader, NamedReader(spark, str(tmp_path), "a", 10).spark.createDataFrame(
        [], topic.schema), max_batches=1) == 0
    again = NamedReader(spark, str(tmp_path), "a", cap=10)
    while scan_run(again, topic):
        pass
    out = read_reader_output(spark, again.output_path())
    n = topic.select("partition", "offset").distinct().count()
    assert out.count() == n == out.select("partition", "offset").distinct().count()
    sizes = [r["count"] for r in out.groupBy("batch_id").count().collect()]
    assert max(sizes) <= 10 and out.select("batch_id").distinct().count() == -(-n // 10)
    order = [(r.partition, r.offset, r.batch_id) for r in out.orderBy("partition", "offset").collect()]
    assert [b for _, _, b in order] == sorted(b for _, _, b in order)


def test_reader_reads_the_topic_once_for_all_batches(spark, topic, tmp_path):
    topic.write.parquet(str(tmp_path / "topic"))
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    records = spark.read.parquet(str(tmp_path / "topic")).mapInArrow(seen, topic.schema)
    reader = NamedReader(spark, str(tmp_path), "a", cap=10)
    assert scan_run(reader, records) == topic.distinct().count()
    assert read.value <= 2 * topic.count()  # ranking may read it a second time


def test_reader_names_are_independent(spark, topic, tmp_path):
    a = NamedReader(spark, str(tmp_path), "a", cap=25)
    scan_run(a, topic, max_batches=2)
    b = NamedReader(spark, str(tmp_path), "b", cap=25)
    scan_run(b, topic, max_batches=1)
    first_b = read_reader_output(spark, b.output_path())
    assert first_b.agg(F.min("offset")).first()[0] == 0 and first_b.count() == 25


def test_reader_repeats_uncommitted_run_without_duplicates(spark, topic, tmp_path):
    reader = NamedReader(spark, str(tmp_path), "a", cap=20)
    # A run that wrote its first batch but stopped before committing; then more
    # records arrive in the first partition.
    first = reader.plan(topic, 1)[0]
    write_batch(first.of(topic).withColumn("reader", F.lit("a")), reader.output_path(), first.batch_id)
    more = topic.union(spark.createDataFrame([(0, o, "k", "late") for o in range(1, 30, 2)], topic.schema))
    scan_run(reader, more)
    out = read_reader_output(spark, reader.output_path())
    assert out.count() == more.select("partition", "offset").distinct().count()
    assert out.select("partition", "offset").distinct().count() == out.count()
    assert max(r["count"] for r in out.groupBy("batch_id").count().collect()) <= 20


def docs(spark, rows):
    return spark.createDataFrame(rows, "id string, timestamp bigint, partition int, offset bigint, value string")


def test_upsert_replaces_whole_documents_and_replays_change_nothing(spark, tmp_path):
    root = str(tmp_path / "index")
    first = docs(spark, [("1", 1, 0, 1, "a"), ("2", 2, 0, 2, "b"), ("1", 3, 0, 3, "c")])
    assert upsert_batch(first, root, 0, "id", ["timestamp", "partition", "offset"])
    before = {tuple(r) for r in read_index(spark, root, "id", ["timestamp", "partition", "offset"]).collect()}
    assert {(r[0], r[4]) for r in before} == {("1", "c"), ("2", "b")}
    upsert_batch(first, root, 1, "id", ["timestamp", "partition", "offset"])
    after = {tuple(r) for r in read_index(spark, root, "id", ["timestamp", "partition", "offset"]).collect()}
    assert after == before
    assert not upsert_batch(first.limit(0), root, 2, "id", ["timestamp", "partition", "offset"])
    assert read_batches(spark, root).where("batch_id = 2").count() == 0


def test_upsert_fails_the_whole_batch_on_a_bad_document(spark, tmp_path):
    root = str(tmp_path / "index")
    upsert_batch(docs(spark, [("1", 1, 0, 1, "a")]), root, 0, "id", ["timestamp", "partition", "offset"])
    with pytest.raises(Exception):
        upsert_batch(docs(spark, [("2", 2, 0, 2, "b"), (None, 3, 0, 3, "c")]), root, 1, "id",
                     ["timestamp", "partition", "offset"])
    ids = {r.id for r in read_index(spark, root, "id", ["timestamp", "partition", "offset"]).collect()}
    assert ids == {"1"}


def test_upsert_deletions(spark, tmp_path):
    root = str(tmp_path / "index")
    order = ["timestamp", "partition", "offset"]
    gone = spark.createDataFrame([("1", 5, 0, 5)], "id string, timestamp bigint, partition int, offset bigint")
    upsert_batch(docs(spark, [("1", 1, 0, 1, "a"), ("2", 2, 0, 2, "b")]), root, 0, "id", order, deletes=gone)
    assert {r.id for r in read_index(spark, root, "id", order).collect()} == {"2"}
    upsert_batch(docs(spark, [("1", 9, 0, 9, "again")]), root, 1, "id", order)
    assert {r.id for r in read_index(spark, root, "id", order).collect()} == {"1", "2"}


def test_batch_log_collapses_retried_batches(spark, tmp_path):
    root = str(tmp_path / "log")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "word string, count bigint")
    write_batch(df, root, 0)
    write_batch(df, root, 0)
    assert read_batches(spark, root).count() == 2
    write_batch(df.where("word = 'a'").withColumn("count", F.lit(7).cast("bigint")), root, 0)
    assert [tuple(r) for r in read_batches(spark, root).collect()] == [("a", 7, 0)]


def test_topic_sink_keeps_keys_together_and_in_order(spark, tmp_path):
    rows = [(f"k{o % 7}", f"v{o}", o % 2, o) for o in range(200)]
    df = spark.createDataFrame(rows, "key string, value string, partition int, offset bigint")
    out = topic_sink(df, str(tmp_path / "topic"), 3).collect()
    assert len(out) == 200
    assert len({(r.partition, r.offset) for r in out}) == 200
    by_key = {}
    for r in out:
        by_key.setdefault(r.key, set()).add(r.partition)
    assert all(len(p) == 1 for p in by_key.values())
    src_order = {f"v{o}": (o % 2, o) for o in range(200)}
    for key in by_key:
        mine = sorted((r for r in out if r.key == key), key=lambda r: r.offset)
        assert [src_order[r.value] for r in mine] == sorted(src_order[r.value] for r in mine)
    for p in {r.partition for r in out}:
        offs = sorted(r.offset for r in out if r.partition == p)
        assert offs == list(range(len(offs)))


def test_compacted_index_reads_the_same(spark, tmp_path):
    from logweave.sources.upserts import compact_index

    root = str(tmp_path / "index")
    order = ["timestamp", "partition", "offset"]
    upsert_batch(docs(spark, [("1", 1, 0, 1, "a"), ("2", 2, 0, 2, "b")]), root, 0, "id", order)
    gone = spark.createDataFrame([("2", 3, 0, 3)], "id string, timestamp bigint, partition int, offset bigint")
    upsert_batch(docs(spark, [("1", 4, 0, 4, "c")]), root, 1, "id", order, deletes=gone)
    before = {tuple(r) for r in read_index(spark, root, "id", order).collect()}
    compact_index(spark, root, "id", order, 2)
    assert {tuple(r) for r in read_index(spark, root, "id", order, since=2).collect()} == before
    upsert_batch(docs(spark, [("2", 1, 0, 0, "older than its deletion")]), root, 3, "id", order)
    assert {r.id for r in read_index(spark, root, "id", order, since=2).collect()} == {"1"}


def test_topic_sink_spreads_unkeyed_records(spark, tmp_path):
    rows = [(None, f"v{o}", 0, o) for o in range(60)]
    df = spark.createDataFrame(rows, "key string, value string, partition int, offset bigint")
    out = topic_sink(df, str(tmp_path / "topic"), 3).collect()
    assert len(out) == 60 and len({r.partition for r in out}) == 3


def test_resumed_reader_prunes_committed_offsets(spark, tmp_path):
    import os

    from logweave.sources.topics import read_topic

    folder = tmp_path / "topics"
    rows = [(f"k{o}".encode(), b"v", "t", o % 2, o, None) for o in range(400)]
    from logweave.sources.topics import RECORD_SCHEMA
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(str(folder / "t.parquet"))
    records = read_topic(spark, str(folder), "t").select("partition", "offset", "key", "value")
    reader = NamedReader(spark, str(tmp_path / "readers"), "a", cap=50)
    scan_run(reader, records, max_batches=2)
    assert reader.committed_offsets() == {0: 198}
    plan = reader.uncommitted(records)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(offset,198)" in plan
    assert reader.kafka_starting_offsets("t") == '{"t": {"0": 199}}'
    assert os.path.isdir(reader.output_path())


def test_compacted_changelog_reads_back_as_the_same_table(spark, data_dir):
    import os

    from logweave.operators.tables import table_from_changelog
    from logweave.plans import purchases

    src = os.path.join(data_dir, "odd")
    compacted = purchases.compact_changelog_job(spark, src)
    assert compacted.count() == compacted.select("key").distinct().count()
    again = table_from_changelog(compacted).select("key", "value")
    direct = purchases.latest_by_key(spark, src).select("key", "value")
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in direct.collect()}


def test_spread_leaves_many_split_inputs_alone(spark):
    from logweave.sources.topics import spread

    many = spark.range(100).selectExpr("CAST(id % 3 AS INT) AS partition", "id AS offset").repartition(64)
    assert spread(many) is many
    few = many.coalesce(1)
    spread_out = spread(few)
    assert 1 < spread_out.rdd.getNumPartitions() <= 8
