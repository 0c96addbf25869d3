"""Streaming jobs equal their batch versions for any split.

Each topic table is cut into several files in (partition, offset) order and
read one file per micro-batch.  Runs are stopped part way and restarted from
their checkpoints; copies of earlier records are replayed in later files.
"""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logweave.operators.payloads import decode_transactions
from logweave.plans import bank, colors, orders, purchases, words
from logweave.sources.sinks import read_batches, write_batch
from logweave.sources.topics import read_topic_stream
from logweave.streaming import jobs
from logweave.streaming.runner import run

SF = "sf0.001"


def stage(data_dir, table, folder, parts, upto=None, replay=True):
    """Write ``table`` as ``parts`` files in record order; files [0, upto) only.

    With ``replay`` every file after the first also repeats a few records of
    the file before it, as a redelivery would.
    """
    t = pq.read_table(os.path.join(data_dir, SF, f"{table}.parquet")).sort_by(
        [("partition", "ascending"), ("offset", "ascending")])
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(folder, exist_ok=True)
    for i in range(parts if upto is None else upto):
        chunk = t.slice(bounds[i], bounds[i + 1] - bounds[i])
        if replay and i > 0:
            prev = t.slice(bounds[i - 1], bounds[i] - bounds[i - 1])
            chunk = pa.concat_tables([prev.slice(0, min(5, prev.num_rows)), chunk])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(chunk, path)
            os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return folder


def stream(spark, folder):
    return read_topic_stream(spark, folder, max_files_per_trigger=1)


def as_set(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()}


@pytest.fixture
def src(data_dir):
    return os.path.join(data_dir, SF)


def test_word_count_stream_with_restart(spark, data_dir, src, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    stage(data_dir, "text_lines", folder, 4, upto=2)
    run(jobs.word_count_query(stream(spark, folder), root))
    stage(data_dir, "text_lines", folder, 4)
    run(jobs.word_count_query(stream(spark, folder), root))
    got = as_set(jobs.changelog_table(jobs.read_changelog(spark, root), "word"), "word", "count")
    assert got == as_set(words.word_count(spark, src), "word", "count")
    log = jobs.read_changelog(spark, root).collect()
    per_word = {}
    for r in sorted(log, key=lambda r: r.seq):
        assert r["count"] > per_word.get(r.word, 0)
        per_word[r.word] = r["count"]


def test_balances_survive_failure_after_write(spark, data_dir, src, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    stage(data_dir, "bank_transactions", folder, 3)
    marker = tmp_path / "failed-once"

    def write_then_fail_once(df, batch_id):
        write_batch(df, f"{root}/balances", batch_id)
        if batch_id == 1 and not marker.exists():
            marker.write_text("x")
            raise RuntimeError("crash after the output was written")

    def start():
        return (jobs.balance_updates(stream(spark, folder)).writeStream.outputMode("update")
                .foreachBatch(write_then_fail_once)
                .option("checkpointLocation", f"{root}/checkpoints/balances")
                .trigger(availableNow=True).start())

    with pytest.raises(Exception):
        run(start())
    run(start())
    attempts = [p for p in os.listdir(f"{root}/balances/batch_id=1")]
    assert len(attempts) == 2
    got = as_set(jobs.read_balances(spark, root), "key", "count", "amount", "time")
    assert got == as_set(bank.bank_balance(spark, src), "key", "count", "amount", "time")


def test_balance_job_sets_rejects_aside(spark, data_dir, src, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    stage(data_dir, "bank_transactions", folder, 3)
    for q in jobs.balance_queries(stream(spark, folder), root):
        run(q)
    rejects = as_set(spark.read.parquet(f"{root}/rejects"), "partition", "offset")
    batch = bank.ingest_transactions(spark, src)
    assert rejects == as_set(batch.where("error IS NOT NULL"), "partition", "offset")


def shuffled(data_dir, table, folder, parts, arrange):
    """``table`` as ``parts`` files whose records come in another order, some twice."""
    t = pq.read_table(os.path.join(data_dir, SF, f"{table}.parquet")).sort_by(
        [("partition", "ascending"), ("offset", "ascending")])
    rows = list(range(t.num_rows))
    if arrange == "reversed":
        rows.reverse()
    elif arrange == "shuffled":
        random.Random(5).shuffle(rows)
    else:  # each file holds a slice of every topic partition
        rows.sort(key=lambda i: t["offset"][i].as_py())
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        chunk = rows[i * len(rows) // parts:(i + 1) * len(rows) // parts] + rows[:5]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.take(chunk), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return folder


@pytest.mark.parametrize("arrange", ["reversed", "shuffled", "interleaved"])
def test_streams_do_not_depend_on_arrival(spark, data_dir, src, tmp_path, arrange):
    root = str(tmp_path / "out")
    bank_in = shuffled(data_dir, "bank_transactions", str(tmp_path / "bank"), 3, arrange)
    run(jobs.per_record_balance_query(stream(spark, bank_in), f"{root}/bank"))
    cols = ("partition", "offset", "key", "count", "amount", "time")
    got = jobs.read_per_record_balances(spark, f"{root}/bank")
    want = as_set(bank.bank_balance_changelog(spark, src), *cols)
    assert as_set(got, *cols) == want and got.count() == len(want)

    votes_in = shuffled(data_dir, "color_votes", str(tmp_path / "votes"), 3, arrange)
    run(jobs.vote_ledger_query(stream(spark, votes_in), f"{root}/changes"))
    cols = ("partition", "offset", "step", "color", "count")
    assert as_set(jobs.read_color_changelog(spark, f"{root}/changes"), *cols) == \
        as_set(colors.favourite_color_changelog(spark, src), *cols)
    for query in jobs.group_queries(jobs.vote_updates(stream(spark, votes_in)), "user", "color",
                                    ["partition", "offset"], f"{root}/counts"):
        run(query)
    assert as_set(jobs.read_group_counts(spark, f"{root}/counts", "user", "color", "partition int, offset bigint"),
                  "color", "count") == as_set(colors.favourite_color(spark, src), "color", "count")


def test_per_record_balances_after_a_restart(spark, data_dir, src, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    stage(data_dir, "bank_transactions", folder, 4, upto=2)
    run(jobs.per_record_balance_query(stream(spark, folder), root))
    stage(data_dir, "bank_transactions", folder, 4)
    run(jobs.per_record_balance_query(stream(spark, folder), root))
    cols = ("partition", "offset", "key", "count", "amount", "time")
    assert as_set(jobs.read_per_record_balances(spark, root), *cols) == as_set(bank.bank_balance_changelog(spark, src), *cols)


def test_order_state_stream_with_restart(spark, data_dir, src, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    for upto in (2, None):
        stage(data_dir, "order_feed", folder, 3, upto=upto)
        for query in jobs.group_queries(jobs.order_updates(stream(spark, folder)), "id", "state", orders.ORDER, root):
            run(query)
    assert as_set(jobs.read_group_counts(spark, root, "id", "state", "timestamp timestamp, partition int, offset bigint"),
                  "state", "count") == as_set(orders.order_state_counts(spark, src), "state", "count")


def test_profile_table_stream(spark, data_dir, src, tmp_path):
    from pyspark.sql import functions as F

    from logweave.sources.topics import utf8

    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    stage(data_dir, "profile_updates", folder, 3)
    rows = (stream(spark, folder).where(F.col("key").isNotNull())
            .select(utf8("key").alias("key"), utf8("value").alias("value"), "partition", "offset"))
    run(jobs.latest_value_query(rows, "key", ["value"], root))
    cols = ("key", "value", "partition", "offset")
    assert as_set(jobs.read_latest_values(spark, root, "key", "value",
                                          "key string, value string, partition int, offset bigint"),
                  *cols) == \
        as_set(purchases.latest_by_key(spark, src), *cols)


def test_archive_keeps_each_record_once(spark, data_dir, src, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    stage(data_dir, "order_feed", folder, 3, upto=2)
    run(jobs.archive_query(stream(spark, folder), root))
    stage(data_dir, "order_feed", folder, 3)
    run(jobs.archive_query(stream(spark, folder), root))
    archived = spark.read.parquet(f"{root}/archive")
    assert archived.count() == archived.select("partition", "offset").distinct().count()
    assert archived.count() == spark.read.parquet(f"{src}/order_feed.parquet") \
        .select("partition", "offset").distinct().count()
    dates = {d for d in os.listdir(f"{root}/archive") if d.startswith("date=")}
    assert dates == {f"date={r[0]}" for r in archived.select("date").distinct().collect()}


def write_records(path, rows, topic):
    """One Parquet file of records in the record schema."""
    from tests.conftest import record_rows

    recs = record_rows(rows, topic)
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC"))])
    cols = list(zip(*recs))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema), path)


def test_enrichment_sees_profiles_added_later(spark, tmp_path):
    profiles = str(tmp_path / "profiles")
    table = f"{profiles}/profile_updates.parquet"
    buys = str(tmp_path / "purchases")
    root = str(tmp_path / "out")
    # Made-up users and purchases.
    write_records(f"{table}/part-0.parquet", [("ann", "First=Ann", 0, 0)], "profile_updates")
    write_records(f"{buys}/part-0.parquet", [("ann", "Pen (1)", 0, 0), ("bo", "Cup (2)", 0, 1)],
                  "purchase_events")
    run(jobs.enrich_query(read_topic_stream(spark, buys), spark, profiles, root))
    write_records(f"{table}/part-1.parquet", [("bo", "First=Bo", 0, 1)], "profile_updates")
    write_records(f"{buys}/part-1.parquet", [("bo", "Hat (3)", 0, 2)], "purchase_events")
    run(jobs.enrich_query(read_topic_stream(spark, buys), spark, profiles, root))
    got = as_set(jobs.read_enriched(spark, root), "output", "offset", "value")
    assert got == {("left", 0, "Purchase=Pen (1), UserInfo=[First=Ann]"),
                   ("inner", 0, "Purchase=Pen (1), UserInfo=[First=Ann]"),
                   ("left", 1, "Purchase=Cup (2), UserInfo=null"),
                   ("left", 2, "Purchase=Hat (3), UserInfo=[First=Bo]"),
                   ("inner", 2, "Purchase=Hat (3), UserInfo=[First=Bo]")}
    assert read_batches(spark, f"{root}/left").select("batch_id").distinct().count() == 2


def test_streams_over_an_empty_topic(spark, tmp_path):
    from logweave.sources.topics import RECORD_SCHEMA

    folder = tmp_path / "empty"
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(str(folder / "color_votes.parquet"))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert jobs.favourite_color_stream(spark, str(folder)).count() == 0
    assert jobs.favourite_color_changelog_stream(spark, str(folder)).count() == 0
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(str(folder / "text_lines.parquet"))
    assert jobs.word_count_stream(spark, str(folder)).count() == 0


def test_fold_of_a_stream_with_late_records(spark, data_dir, tmp_path):
    """A fold that depends on the order, over files that arrive last to first."""
    whole = stage(data_dir, "bank_transactions", str(tmp_path / "whole"), 3)
    late = tmp_path / "late"
    late.mkdir()
    names = sorted(os.listdir(whole), reverse=True)
    root = str(tmp_path / "fold")

    def step(state, row):
        return (state[0] * 31 + row["amount"] + row["offset"]) % 1_000_003, state[1] + 1

    def read():
        return as_set(jobs.read_fold(
            spark, root, "partition int, offset bigint, key string, amount bigint", "key", ["partition", "offset"],
            lambda: (7, 0), step, "hash bigint, n bigint"), "key", "hash", "n")

    for arrived in (names[:1], names[1:]):
        for name in arrived:
            os.link(os.path.join(whole, name), late / name)
        accepted = bank.accepted(decode_transactions(stream(spark, str(late)))).selectExpr(
            "partition", "offset", "key", "cast(amount as bigint) amount")
        run(jobs.fold_query(accepted, root))

    expected = {}
    rows = bank.accepted(bank.decoded_transactions(spark, os.path.join(data_dir, SF))).orderBy("partition", "offset").collect()
    for r in rows:
        expected[r.key] = step(expected.get(r.key, (7, 0)), {"amount": int(r.amount), "offset": r.offset})
    assert read() == {(k, *v) for k, v in expected.items()}
