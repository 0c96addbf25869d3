"""The block scan and the ordered fold against brute-force Python.

Rows are random or made up for the tests.
"""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.operators.fold import fold_by_key
from logweave.operators.scan import Measure, offset_block, running_scan
from logweave.plans import statements


def brute(rows, inclusive=True):
    """Per key in (partition, offset) order: running count, sum, max, last non-null."""
    out, state = {}, {}
    for key, p, o, amount, tag in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        s = state.setdefault(key, {"n": 0, "sum": 0, "max": None, "last": None})
        before = dict(s)
        s["n"] += 1
        s["sum"] += amount
        s["max"] = amount if s["max"] is None else max(s["max"], amount)
        if tag is not None:
            s["last"] = tag
        view = s if inclusive else before
        out[(p, o)] = (view["n"], view["sum"], view["max"] if inclusive or before["n"] else None,
                       view["last"])
    return out


def scan(spark, rows, block_size, inclusive=True, dedupe=False):
    df = spark.createDataFrame(rows, "key string, partition int, offset bigint, amount bigint, tag string")
    res = running_scan(df, ["key"], ["partition", "offset"], offset_block(size=block_size),
                       [Measure("n", "count", F.lit(1)), Measure("sum", "sum", F.col("amount")),
                        Measure("max", "max", F.col("amount")), Measure("last", "last", F.col("tag"))],
                       inclusive=inclusive, dedupe=dedupe)
    return {(r.partition, r.offset): (r.n, r.sum, r["max"], r["last"]) for r in res.collect()}


row = st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 2), st.integers(0, 60),
                st.integers(-50, 50), st.one_of(st.none(), st.sampled_from(["x", "y", "z"])))


@settings(max_examples=15, deadline=None)
@given(st.lists(row, min_size=1, max_size=60, unique_by=lambda r: (r[1], r[2])))
def test_running_scan_matches_brute_force(spark, rows):
    assert scan(spark, rows, block_size=4) == brute(rows)
    assert scan(spark, rows, block_size=4, inclusive=False) == brute(rows, inclusive=False)


def test_hot_key_over_many_blocks_with_copies(spark):
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.6 else f"k{rnd.randrange(5)}", rnd.randrange(3), o,
             rnd.randrange(100), rnd.choice([None, "t1", "t2"])) for o in range(400)]
    copies = rows + rows[::13]
    assert scan(spark, copies, block_size=16, dedupe=True) == brute(rows)


def test_equal_places_count_together(spark):
    rows = [(k, at, 10 * at + n) for k in "ab" for at in (1, 2, 2, 2, 5, 9, 9) for n in range(2)]
    df = spark.createDataFrame(rows, "key string, at bigint, amount bigint")
    for inclusive in (True, False):
        got = running_scan(df, ["key"], ["at"], [F.floor(F.col("at") / F.lit(4))], [Measure("sum", "sum", F.col("amount"))],
                           inclusive=inclusive, dedupe=False, ties=True).select("key", "at", "amount", "sum").collect()
        assert sorted(map(tuple, got)) == sorted(
            (k, at, x, sum(r[2] for r in rows if r[0] == k and (r[1] < at or inclusive and r[1] == at))) for k, at, x in rows)


def test_unusual_transactions_at_the_edges_of_a_week(spark):
    week, hour = statements.WEEK_MS, 3_600_000
    # Made up for the test: equal times, equal amounts, both ends of a week, a missing account and times before 1970.
    times = [0, 0, 5, 5, hour - 1, hour, hour, 2 * hour, week - 1, week, week + 1, week + 5, week + 6, week + hour, -week, -1, -1]
    rows = [(0, n, key, (-1) ** n * (900 if n % 4 == 3 else 1 + n % 2), at)
            for n, (key, at) in enumerate((k, t) for k in ("a", "b", None) for t in times)]
    expected = []
    for partition, offset, key, amount, at in rows:
        sizes = [abs(r[3]) for r in rows if key and r[2] == key and at - week <= r[4] < at]
        if len(sizes) >= 3 and abs(amount) * len(sizes) > 2 * sum(sizes):
            expected.append((partition, offset, key, amount, at, len(sizes), sum(sizes) / len(sizes)))
    df = spark.createDataFrame(rows, "partition int, offset bigint, key string, amount bigint, time_ms bigint")
    assert expected
    assert sorted(map(tuple, statements.unusual(df, least=3, times=2).collect())) == sorted(expected)
    assert statements.unusual(df.limit(0)).count() == 0


def test_global_order_without_keys(spark):
    df = spark.createDataFrame([(p, o) for p in range(3) for o in range(0, 50, 3)],
                               "partition int, offset bigint")
    ranked = running_scan(df, [], ["partition", "offset"], offset_block(size=8),
                          [Measure("rank", "count", F.lit(1))])
    got = sorted((r.partition, r.offset, r["rank"]) for r in ranked.collect())
    assert [g[2] for g in got] == list(range(1, len(got) + 1))


def _init():
    return ("",)


def _concat(state, row):
    # Order-sensitive and not associative: the result shows the exact order.
    return (state[0] + row["tag"],)


def test_fold_applies_rows_in_order(spark):
    rnd = random.Random(3)
    rows = [(f"k{rnd.randrange(4)}", rnd.randrange(2), o, chr(97 + rnd.randrange(26))) for o in range(300)]
    df = spark.createDataFrame(rows, "key string, partition int, offset bigint, tag string").repartition(7)
    got = {r.key: r.s for r in fold_by_key(df, "key", ["partition", "offset"], _init, _concat,
                                           "s string").collect()}
    want = {}
    for k, p, o, t in sorted(rows, key=lambda r: (r[1], r[2])):
        want[k] = want.get(k, "") + t
    assert got == want


def test_fold_with_merge_splits_hot_keys(spark):
    rows = [("hot" if o % 4 else "cold", 0, o, o % 7) for o in range(500)]
    df = spark.createDataFrame(rows, "key string, partition int, offset bigint, v bigint")
    res = fold_by_key(df, "key", ["partition", "offset"], lambda: (0, 0),
                      lambda s, r: (s[0] + 1, s[1] + r["v"]), "n bigint, total bigint",
                      merge=lambda a, b: (a[0] + b[0], a[1] + b[1]), block=offset_block(size=32))
    got = {r.key: (r.n, r.total) for r in res.collect()}
    want = {}
    for k, _, _, v in rows:
        n, t = want.get(k, (0, 0))
        want[k] = (n + 1, t + v)
    assert got == want
