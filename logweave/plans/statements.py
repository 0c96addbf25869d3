"""Account reports from the transaction topic: daily statements and unusual transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.instants import MS_PER_DAY
from logweave.operators.scan import Measure, running_scan
from logweave.plans.bank import TRANSACTIONS_SQL, accepted, decoded_transactions

WEEK_MS = 7 * MS_PER_DAY
LEAST_IN_WEEK = 10
TIMES_MEAN = 10
# Milliseconds of one account that a task goes through.
SCANNED_MS = 3_600_000


def statements(transactions: DataFrame) -> DataFrame:
    """Per account and UTC date: count, opening balance, credits, debits and closing balance.

    ``transactions`` must hold each accepted transaction once.  Amounts are summed
    per day before the shuffle; what is left of a hot account is a row per day.
    """
    date = F.date_from_unix_date(F.floor(F.col("time_ms") / F.lit(MS_PER_DAY)).cast("int"))
    days = transactions.groupBy("key", date.alias("date")).agg(
        F.count(F.lit(1)).alias("count"), F.sum(F.greatest("amount", F.lit(0))).cast("bigint").alias("credits"),
        F.sum(F.least("amount", F.lit(0))).cast("bigint").alias("debits"))
    upto = Window.partitionBy("key").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = days.withColumn("closing", F.sum(F.col("credits") + F.col("debits")).over(upto))
    return closing.select("key", "date", "count", (F.col("closing") - F.col("credits") - F.col("debits")).alias("opening"),
                          "credits", "debits", "closing")


def unusual(transactions: DataFrame, least: int = LEAST_IN_WEEK, times: int = TIMES_MEAN) -> DataFrame:
    """Transactions of more than ``times`` the mean size of those in the week before.

    The week holds the account's earlier transactions of up to 7 days, by their own
    times; with fewer than ``least`` nothing is unusual.  ``transactions`` must hold
    each accepted transaction once.  Each enters the account's running totals at its
    time and leaves them 7 days later, so the totals before a moment are those of its
    week.  They are scanned in blocks, so an account with a large share of all
    transactions is spread over many tasks.
    """
    size = F.abs("amount")
    moves = transactions.select("partition", "offset", "key", "amount", F.inline(F.array(
        F.struct(F.col("time_ms").alias("at"), F.lit(1).alias("n")),
        F.struct((F.col("time_ms") + WEEK_MS).alias("at"), F.lit(-1).alias("n")))))
    weeks = running_scan(moves, ["key"], ["at"], [F.floor(F.col("at") / F.lit(SCANNED_MS))], [
        Measure("week_count", "sum", F.col("n")), Measure("week_sum", "sum", F.col("n") * size)], inclusive=False, ties=True)
    return (weeks.where((F.col("n") == 1) & (F.col("week_count") >= least) & (size * F.col("week_count") > times * F.col("week_sum")))
            .select("partition", "offset", "key", "amount", F.col("at").alias("time_ms"), "week_count",
                    (F.col("week_sum") / F.col("week_count")).alias("week_mean")))


def account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's daily statement."""
    return statements(accepted(decoded_transactions(spark, source_dir)))


def unusual_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions far larger than what the account moved in the week before."""
    return unusual(accepted(decoded_transactions(spark, source_dir)))


# DuckDB SQL computing the same results, used by the tests as an independent
# check.
ACCOUNT_STATEMENTS_SQL = TRANSACTIONS_SQL + r"""
, days AS (
  SELECT key, CAST(make_timestamp(time_ms * 1000) AS DATE) AS date, count(*) AS count,
         CAST(sum(greatest(amount, 0)) AS BIGINT) AS credits, CAST(sum(least(amount, 0)) AS BIGINT) AS debits
  FROM ok GROUP BY ALL
), balances AS (
  SELECT *, CAST(sum(credits + debits) OVER (PARTITION BY key ORDER BY date) AS BIGINT) AS closing FROM days
)
SELECT key, date, count, closing - credits - debits AS opening, credits, debits, closing FROM balances
"""

UNUSUAL_TRANSACTIONS_SQL = TRANSACTIONS_SQL + r"""
, weeks AS (
  SELECT *, count(*) OVER w AS week_count, sum(abs(amount)) OVER w AS week_sum FROM ok
  WINDOW w AS (PARTITION BY key ORDER BY time_ms RANGE BETWEEN 604800000 PRECEDING AND 1 PRECEDING)
)
SELECT partition, "offset", key, amount, time_ms, week_count, CAST(week_sum AS DOUBLE) / week_count AS week_mean
FROM weeks WHERE week_count >= 10 AND abs(amount) * week_count > 10 * week_sum
"""
