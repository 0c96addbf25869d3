"""Running aggregates in key order that stay parallel on hot keys.

A changelog of an aggregate is a running aggregate: the value after each
record, in the key's order.  Written as one window over ``partitionBy(key)``
it puts a whole key into one task, and a single key may hold a third of a
topic.  The scan here splits each key's order into bounded blocks (an offset
range bounds a block by construction; a time slice bounds it by the topic's
rate), then:

1. windows over (key, block), which bounds every task;
2. summarises each (key, block) into one row (sum, count, max, last value);
3. runs a second, much smaller window over those summaries per key to get
   what every block inherits from the blocks before it;
4. joins that carry back on (key, block) and combines.

Only the block summaries are shuffled a second time.  The big input is
repartitioned once by (key, block), and the summary aggregate, the bounded
window and the join all reuse that partitioning.  The block column must be a
non-decreasing function of the order (for example ``offset div 2^20`` within a
partition, or the minute of the timestamp), so that blocks sort like their
rows.  With no key (one global order, as for numbering a whole topic) the
carry window runs in one task over the block summaries only: one row per
block, not per record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block: a block holds at most this many records of a partition.
OFFSET_BLOCK = 1 << 20
# Milliseconds per block for time-ordered scans.
TIME_BLOCK_MS = 60_000


@dataclass(frozen=True)
class Measure:
    """One running aggregate: ``kind`` is sum, count, max or last (non-null)."""
    name: str
    kind: str
    column: Column


def offset_block(partition: str = "partition", offset: str = "offset",
                 size: int = OFFSET_BLOCK) -> list[Column]:
    """Blocks for an order that starts with (partition, offset)."""
    return [F.col(partition), F.floor(F.col(offset) / F.lit(size))]


def time_block(ts: str = "timestamp", size_ms: int = TIME_BLOCK_MS) -> list[Column]:
    """Blocks for an order that starts with a timestamp."""
    return [F.floor(F.unix_millis(F.col(ts)) / F.lit(size_ms))]


def running_scan(df: DataFrame, keys: list[str], order: list[str],
                 block: list[Column], measures: list[Measure],
                 inclusive: bool = True, dedupe: bool = True, ties: bool = False) -> DataFrame:
    """Add each measure's running value per ``keys`` in ``order``.

    ``order`` must be unique within a key.  With ``inclusive`` the current row
    counts; otherwise the value covers the rows before it (null where there
    are none, 0 for sums and counts).  ``keys`` may be empty for one global
    order.  Key columns must not be null.

    With ``ties``, ``order`` is a single whole number that may repeat within a key.
    Rows equal in it count for each other if ``inclusive``, and not otherwise.  This
    is for sums, counts and greatest values.

    ``dedupe`` (the default) drops identical rows after the repartition,
    which removes repeated deliveries without another shuffle.  It also
    keeps the optimizer from narrowing the summary branch's input, so both
    branches share one shuffle of the data; without it the summary reads a
    pruned copy and the input is computed twice.
    """
    bnames = [f"_blk{i}" for i in range(len(block))]
    mnames = [f"_m_{m.name}" for m in measures]
    data = df
    for n, c in zip(bnames, block):
        data = data.withColumn(n, c)
    part = keys + bnames
    # Stated once here, these non-null conditions are the ones the optimizer
    # would otherwise infer for one side of the final join only.
    for c in part:
        data = data.where(F.col(c).isNotNull())
    data = data.repartition(*part)
    if dedupe:
        data = data.distinct()
    for n, m in zip(mnames, measures):
        data = data.withColumn(n, m.column)

    order_struct = F.struct(*[F.col(c) for c in order])

    # Per (key, block): one summary row.
    summary_aggs = []
    for n, m in zip(mnames, measures):
        c = F.col(n)
        if m.kind == "sum":
            summary_aggs.append(F.sum(c).alias(n))
        elif m.kind == "count":
            summary_aggs.append(F.count(c).alias(n))
        elif m.kind == "max":
            summary_aggs.append(F.max(c).alias(n))
        elif m.kind == "last":
            summary_aggs.append(F.max_by(c, F.when(c.isNotNull(), order_struct)).alias(n))
        else:
            raise ValueError(f"unknown measure kind {m.kind!r}")
    summary = data.groupBy(*part).agg(*summary_aggs)

    # What each block inherits from the earlier blocks of its key.
    before = Window.orderBy(*bnames) if not keys else \
        Window.partitionBy(*keys).orderBy(*bnames)
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for n, m in zip(mnames, measures):
        c = F.col(n)
        if m.kind in ("sum", "count"):
            carry_cols.append(F.sum(c).over(before).alias(f"{n}_carry"))
        elif m.kind == "max":
            carry_cols.append(F.max(c).over(before).alias(f"{n}_carry"))
        else:
            carry_cols.append(F.last(c, ignorenulls=True).over(before).alias(f"{n}_carry"))
    carry = summary.select(*part, *carry_cols)

    # Inside the block, in order.
    end = Window.currentRow if inclusive else -1
    ordered = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order])
    within_w = (ordered.rangeBetween if ties else ordered.rowsBetween)(Window.unboundedPreceding, end)
    within = data
    for n, m in zip(mnames, measures):
        c = F.col(n)
        if m.kind == "sum":
            expr = F.sum(c).over(within_w)
        elif m.kind == "count":
            expr = F.count(c).over(within_w)
        elif m.kind == "max":
            expr = F.max(c).over(within_w)
        else:
            expr = F.last(c, ignorenulls=True).over(within_w)
        within = within.withColumn(f"{n}_in", expr)

    # Every (key, block) of the data has its summary row, so an inner join
    # loses nothing; unlike an outer join it lets the optimizer infer the same
    # filters for both sides, which keeps their inputs identical and lets the
    # summary reuse the data's shuffle instead of reading the input again.
    joined = within.join(carry, on=part, how="inner")
    for n, m in zip(mnames, measures):
        inner, outer = F.col(f"{n}_in"), F.col(f"{n}_carry")
        if m.kind in ("sum", "count"):
            value = F.coalesce(outer, F.lit(0)) + F.coalesce(inner, F.lit(0))
        elif m.kind == "max":
            value = F.greatest(outer, inner)
        else:
            value = F.coalesce(inner, outer)
        joined = joined.withColumn(m.name, value)
    drop = bnames + mnames + [f"{n}_in" for n in mnames] + [f"{n}_carry" for n in mnames]
    return joined.drop(*drop)
