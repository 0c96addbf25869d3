"""Streaming jobs over topics stored as Parquet files (or any record stream).

Each ``*_query`` function takes a streaming DataFrame of records and output
and checkpoint locations, starts the query (or queries) and returns them.
Each ``read_*`` function returns what the sinks hold as a table.  The
``(spark, source_dir)`` jobs at the end run a query until it has caught up
with the folder and return the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logweave.functions.instants import format_instant_millis, utc_date
from logweave.operators.fold import State, Step, fold_by_key
from logweave.operators.payloads import decode_pairs, decode_stock, decode_transactions
from logweave.operators.tables import count_by_key, latest_per_key
from logweave.plans import bank, colors, orders, purchases, tweets, words
from logweave.session import run_dir
from logweave.sources.sinks import read_batches, write_batch
from logweave.sources.topics import RECORD_COLUMNS, read_topic_stream, utf8
from logweave.streaming.runner import run, start_append_query, start_update_query

# ------------------------------------------------------------------ word counts


def word_count_query(records: DataFrame, root: str) -> StreamingQuery:
    """Word counts kept current; each batch publishes the words it changed.

    Repeated deliveries are dropped by (partition, offset) across batches.
    The sink records are (word, count, seq) with seq the batch id: a
    changelog that reads back into the table by taking each word's highest
    seq.
    """
    once = records.dropDuplicates(["partition", "offset"]).select("value")
    counts = words.tokens(once).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return start_update_query(
        counts, f"{root}/changelog", f"{root}/checkpoint",
        prepare=lambda df, batch_id: df.withColumn("seq", F.lit(batch_id).cast("bigint")))


def read_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The word-count changelog records: word, count, seq."""
    return read_batches(spark, f"{root}/changelog", "word string, count bigint, seq bigint").select(
        "word", "count", "seq")


def changelog_table(changelog: DataFrame, key: str, seq: str = "seq") -> DataFrame:
    """A changelog read back into its table: the highest seq per key."""
    return latest_per_key(changelog, [key], [seq]).drop(seq)


# ------------------------------------------------------------------ balances


def balance_updates(records: DataFrame) -> DataFrame:
    """Streaming balances per account (update mode), each transaction counted once."""
    ok = (decode_transactions(records).where(F.col("error").isNull())
          .dropDuplicates(["partition", "offset"]))
    return ok.groupBy("key").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").cast("bigint").alias("amount"),
        F.max("time_ms").alias("time_ms"))


def balance_queries(records: DataFrame, root: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Exactly-once balances, plus the rejected transactions set aside.

    Balances: transactions are deduplicated by (partition, offset) across
    batches and aggregated per account in Spark's state store; each batch
    publishes the absolute balances it changed under its batch id, so a
    retried batch rewrites the same rows and a reader never double counts.
    Rejects go to a file sink, which commits each batch exactly once.
    """
    decoded = decode_transactions(records)
    published = start_update_query(balance_updates(records), f"{root}/balances",
                                   f"{root}/checkpoints/balances")
    rejects = (decoded.where(F.col("error").isNotNull())
               .dropDuplicates(["partition", "offset"])
               .select("partition", "offset", "key", "error"))
    aside = start_append_query(rejects, f"{root}/rejects", f"{root}/checkpoints/rejects")
    return published, aside


def read_balances(spark: SparkSession, root: str) -> DataFrame:
    rows = read_batches(spark, f"{root}/balances",
                        "key string, count bigint, amount bigint, time_ms bigint")
    latest = latest_per_key(rows, ["key"], ["batch_id"])
    return latest.select(
        "key", "count", "amount",
        format_instant_millis(F.greatest(F.col("time_ms"), F.lit(0).cast("bigint"))).alias("time"))


def per_record_balance_query(records: DataFrame, root: str) -> StreamingQuery:
    """Accepted transactions appended to a ledger, from which every balance follows.

    A record may arrive after later ones of its account, and then changes all
    balances after it.  So the ledger holds the transactions, and
    :func:`read_per_record_balances` runs the balances over it.  No state grows
    with the records, and copies are removed on reading.
    """
    accepted = bank.accepted(decode_transactions(records)).withColumn("amount", F.col("amount").cast("bigint"))
    return start_append_query(accepted, f"{root}/ledger", f"{root}/checkpoint")


def read_per_record_balances(spark: SparkSession, root: str) -> DataFrame:
    """The balance after each transaction received so far."""
    return bank.balance_changelog(spark.read.schema(
        "partition int, offset bigint, key string, amount bigint, time_ms bigint").parquet(f"{root}/ledger"))


# ------------------------------------------------------------------ folds


def fold_query(records: DataFrame, root: str) -> StreamingQuery:
    """Records appended to a ledger, for :func:`read_fold`.

    ``records`` may hold any columns, among them those that give the order.  A record
    that arrives late changes every state after it, so the ledger keeps records, not states.
    """
    return start_append_query(records, f"{root}/ledger", f"{root}/checkpoint")


def read_fold(spark: SparkSession, root: str, columns: str, key: str, order: list[str], init: Callable[[], State],
              step: Step, state_schema: str, merge: Callable[[State, State], State] | None = None,
              block: list[Column] | None = None) -> DataFrame:
    """Each key's state after the records received so far, in ``order`` and without copies.

    ``columns`` is the ledger's schema; the rest is as in :func:`logweave.operators.fold.fold_by_key`.
    """
    ledger = spark.read.schema(columns).parquet(f"{root}/ledger").distinct()
    return fold_by_key(ledger, key, order, init, step, state_schema, merge, block)


# ------------------------------------------------------------------ counts of current groups


def group_queries(updates: DataFrame, key: str, group: str, order: list[str],
                  root: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Each key's current group, and every group seen, for :func:`read_group_counts`.

    Late and repeated updates change nothing: the order decides, not arrival.
    """
    current = latest_value_query(updates, key, [group], f"{root}/current", order)
    groups = start_append_query(updates.select(group).dropDuplicates(), f"{root}/groups", f"{root}/checkpoints/groups")
    return current, groups


def read_group_counts(spark: SparkSession, root: str, key: str, group: str, order_schema: str) -> DataFrame:
    """Keys per current group; a group that has lost all its keys stays with count 0."""
    order = StructType.fromDDL(order_schema).fieldNames()
    current = read_latest_values(spark, f"{root}/current", key, group, f"{key} string, {group} string, {order_schema}", order)
    groups = spark.read.schema(f"{group} string").parquet(f"{root}/groups").distinct()
    return groups.join(count_by_key(current, group), group, "left").select(
        group, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def vote_updates(records: DataFrame) -> DataFrame:
    return colors.valid_votes(decode_pairs(records)).select("user", "color", "partition", "offset")


def vote_ledger_query(records: DataFrame, root: str) -> StreamingQuery:
    """Valid votes appended to a ledger, read by :func:`read_color_changelog`."""
    return start_append_query(vote_updates(records), f"{root}/votes", f"{root}/checkpoint")


def read_color_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Every count change of the votes received so far, in whatever order they came."""
    return colors.color_changelog(spark.read.schema(
        "user string, color string, partition int, offset bigint").parquet(f"{root}/votes"))


def order_updates(records: DataFrame) -> DataFrame:
    decoded = orders.valid_orders(orders.decode_orders(records))
    return decoded.where(F.col("state").isNotNull()).select("id", "state", *orders.ORDER)


# ------------------------------------------------------------------ latest per key


def latest_value_query(rows: DataFrame, key: str, value_cols: list[str], root: str,
                       order: Sequence[str] = ("partition", "offset")) -> StreamingQuery:
    """Latest value per key in ``order``, kept in the state store.

    Each batch publishes the keys it changed, a deletion as a null value.
    Copies and late older records cannot win: the order decides, not arrival.
    """
    latest = rows.groupBy(key).agg(F.max_by(
        F.struct(*value_cols, *order), F.struct(*order)).alias("_latest"))
    flat = latest.select(key, "_latest.*")
    return start_update_query(flat, f"{root}/changes", f"{root}/checkpoint")


def read_latest_values(spark: SparkSession, root: str, key: str, present: str,
                       schema: str | None = None,
                       order: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """The current table: per key the newest published row, unless deleted."""
    rows = read_batches(spark, f"{root}/changes", schema).drop("batch_id")
    latest = latest_per_key(rows, [key], list(order))
    return latest.where(F.col(present).isNotNull())


# ------------------------------------------------------------------ archive and filters


ARCHIVE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp, date date")


def archive_query(records: DataFrame, root: str) -> StreamingQuery:
    """Records landed in a date-partitioned folder, each (partition, offset) once."""
    once = records.dropDuplicates(["partition", "offset"]).select(
        *RECORD_COLUMNS, utc_date(F.col("timestamp")).alias("date"))
    return start_append_query(once, f"{root}/archive", f"{root}/checkpoint", partition_by=["date"])


def important_posts_query(records: DataFrame, root: str) -> StreamingQuery:
    """Tracked posts by widely followed authors appended to an output topic.

    The filter runs first, so the deduplication state holds kept posts only.
    """
    kept = tweets.important_posts(records).dropDuplicates(["partition", "offset"])
    return start_append_query(kept, f"{root}/topic", f"{root}/checkpoint")


def enrich_query(purchase_records: DataFrame, spark: SparkSession, profiles_dir: str,
                 root: str, table: Callable[[], DataFrame] | None = None) -> StreamingQuery:
    """Purchases enriched from a profile table that keeps changing.

    Each batch asks ``table()`` for the current profiles (key, value), so
    profiles added since the last batch are seen.  By default that is the
    profile topic under ``profiles_dir`` read as a table; a caller with a
    maintained current table (for example the output of
    :func:`latest_value_query`, or a compacted copy) passes a loader for it
    instead, which keeps the per-batch read proportional to the number of
    users rather than to the whole changelog.  The batch is joined once
    (left), persisted, and written to both outputs under the batch id.
    """
    events = (purchase_records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
              .dropDuplicates(["partition", "offset"])
              .select("partition", "offset", utf8("key").alias("user"),
                      utf8("value").alias("purchase")))

    def current_profiles() -> DataFrame:
        if table is not None:
            return table()
        return purchases.table_from_changelog(purchases.profile_changes(spark, profiles_dir))

    def enrich(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        profiles = current_profiles().select(F.col("key").alias("user"), F.col("value").alias("_profile"))
        joined = batch.join(profiles, "user", "left").select(
            "partition", "offset", "user", "purchase", "_profile",
            purchases.enriched_text(F.col("purchase"), F.col("_profile")).alias("value")).persist()
        try:
            write_batch(joined.drop("_profile"), f"{root}/left", batch_id)
            write_batch(joined.where(F.col("_profile").isNotNull()).drop("_profile"),
                        f"{root}/inner", batch_id)
        finally:
            joined.unpersist()

    return (events.writeStream.foreachBatch(enrich)
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def read_enriched(spark: SparkSession, root: str) -> DataFrame:
    schema = "partition int, offset bigint, user string, purchase string, value string"
    parts = [read_batches(spark, f"{root}/{o}", schema).select(
        F.lit(o).alias("output"), "partition", "offset", "user", "purchase", "value")
        for o in ("inner", "left")]
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------------------ jobs


def _stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_topic_stream(spark, source_dir, table)


def word_count_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "word_count_stream")
    run(word_count_query(_stream(spark, source_dir, words.TOPIC), root))
    return changelog_table(read_changelog(spark, root), "word")


def changelog_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "changelog_sink")
    run(word_count_query(_stream(spark, source_dir, words.TOPIC), root))
    return read_changelog(spark, root)


def bank_balance_stream_exactly_once(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "bank_balance_stream")
    # The balance and reject queries are independent and run side by side.
    queries = balance_queries(_stream(spark, source_dir, "bank_transactions"), root)
    for q in queries:
        run(q)
    return read_balances(spark, root)


def stream_emit_per_record(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_emit_per_record")
    run(per_record_balance_query(_stream(spark, source_dir, "bank_transactions"), root))
    return read_per_record_balances(spark, root)


def favourite_color_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "favourite_color_stream")
    updates = vote_updates(_stream(spark, source_dir, colors.TOPIC))
    for query in group_queries(updates, "user", "color", ["partition", "offset"], root):
        run(query)
    return read_group_counts(spark, root, "user", "color", "partition int, offset bigint")


def favourite_color_changelog_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "favourite_color_changelog_stream")
    run(vote_ledger_query(_stream(spark, source_dir, colors.TOPIC), root))
    return read_color_changelog(spark, root)


def order_state_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "order_state_counts_stream")
    for query in group_queries(order_updates(_stream(spark, source_dir, orders.TOPIC)), "id", "state", orders.ORDER, root):
        run(query)
    return read_group_counts(spark, root, "id", "state", "timestamp timestamp, partition int, offset bigint")


def profile_table_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "profile_table_stream")
    rows = (_stream(spark, source_dir, purchases.PROFILES).where(F.col("key").isNotNull())
            .select(utf8("key").alias("key"), utf8("value").alias("value"), "partition", "offset"))
    run(latest_value_query(rows, "key", ["value"], root))
    return read_latest_values(spark, root, "key", "value",
                              "key string, value string, partition int, offset bigint")


def stock_levels_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "stock_levels_stream")
    valid = decode_stock(_stream(spark, source_dir, "stock_feed")).where(F.col("error").isNull())
    run(latest_value_query(valid.select("product", "quantity", "partition", "offset"),
                           "product", ["quantity"], root))
    return read_latest_values(spark, root, "product", "quantity",
                              "product string, quantity int, partition int, offset bigint"
                              ).select("product", "quantity")


def topic_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "topic_archive")
    run(archive_query(_stream(spark, source_dir, orders.TOPIC), root))
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{root}/archive").select(*RECORD_COLUMNS, "date")


def important_tweets_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "important_tweets_stream")
    run(important_posts_query(_stream(spark, source_dir, tweets.TOPIC), root))
    return spark.read.schema("partition int, offset bigint, timestamp timestamp, value string") \
        .parquet(f"{root}/topic")


def enrich_purchases_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "enrich_purchases_stream")
    run(enrich_query(_stream(spark, source_dir, purchases.PURCHASES), spark, source_dir, root))
    return read_enriched(spark, root)

