"""Column expressions against hand-worked and brute-force expectations.

All texts, numbers and instants below are made up for the tests, malformed
ones on purpose.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.functions.binary import bytes_to_int, int_to_bytes
from logweave.functions.instants import format_instant_millis, iso_instant_millis, utc_date
from logweave.functions.jsonvalues import is_numeric_text, truncated_number
from logweave.functions.text import lower_text, mentions_any, split_fields, split_on_spaces


def java_split_spaces(s: str) -> list[str]:
    """Reference: split at single spaces, trailing empty tokens removed."""
    parts = s.split(" ")
    if s == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_split_edge_cases(spark):
    cases = {"a  b ": ["a", "", "b"], " a": ["", "a"], "": [""], "  ": [],
             "a\tb": ["a\tb"], "a \n": ["a", "\n"], None: None}
    got = col_values(spark, list(cases), split_on_spaces)
    assert got == list(cases.values())


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t\nΣ", max_size=12), min_size=1, max_size=20))
def test_split_matches_reference(spark, texts):
    got = col_values(spark, texts, split_on_spaces)
    assert got == [java_split_spaces(t) for t in texts]


def test_lower_is_full_unicode(spark):
    values = ["ΟΔΟΣ", "İstanbul", "Straße", "ΣΑΣ Σ"]
    assert col_values(spark, values, lower_text) == [v.lower() for v in values]


def test_split_fields_drops_trailing_empty(spark):
    got = col_values(spark, ["bob,red", "bob,", ",", ",red", "bob,,red", "a,b,,", "x"], lambda c: split_fields(c, ","))
    assert got == [["bob", "red"], ["bob"], [], ["", "red"], ["bob", "", "red"], ["a", "b"], ["x"]]


def test_mentions_whole_words(spark):
    values = ["Go #USA!", "usage", "Bitcoin's rise", "sporty", "SPORT", None, "ver_sport"]
    got = col_values(spark, values, lambda c: mentions_any(c, ["usa", "bitcoin", "politics", "sport"]))
    assert got == [True, False, True, False, True, False, False]


def test_iso_instants(spark):
    values = ["2019-12-01T10:00:00Z", "2019-12-01T10:00:05.120999Z", "1969-12-31T00:00:00Z",
              "2019-12-01T10:00:00.123456789Z", "2019-12-01", "2019-02-30T10:00:00Z",
              "2019-12-01T10:00:00+01:00", "n/a", "2019-12-01T10:00:00.1234567891Z", None]
    got = col_values(spark, values, iso_instant_millis)
    assert got == [1575194400000, 1575194405120, -86400000, 1575194400123,
                   None, None, None, None, None, None]


def test_format_instants(spark):
    ms = [1575194400000, 1575194405120, 0, -1, -86400000, 1575194405007]
    got = col_values(spark, ms, format_instant_millis, "bigint")
    assert got == ["2019-12-01T10:00:00Z", "2019-12-01T10:00:05.120Z", "1970-01-01T00:00:00Z",
                   "1969-12-31T23:59:59.999Z", "1969-12-31T00:00:00Z", "2019-12-01T10:00:05.007Z"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-(10 ** 13), max_value=4 * 10 ** 12), min_size=1, max_size=20))
def test_format_matches_python(spark, values):
    got = col_values(spark, values, format_instant_millis, "bigint")
    for v, text in zip(values, got):
        t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)
        want = t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{v % 1000:03d}" if v % 1000 else "") + "Z"
        assert text == want


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 2, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_numbers(spark):
    values = ["12", "-12.9", "12.5", "7", "3.4", "1e3", "-0.5", "n/a", "", None, "+4", ".5", "NaN"]
    numeric = col_values(spark, values, is_numeric_text)
    assert numeric == [True, True, True, True, True, True, True, False, False, False, True, True, False]
    trunc = col_values(spark, values, truncated_number)
    assert [None if t is None else int(t) for t in trunc] == [12, -12, 12, 7, 3, 1000, 0, None, None, None, 4, 0, None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1), min_size=1, max_size=20))
def test_int32_round_trip(spark, values):
    encoded = col_values(spark, values, lambda c: int_to_bytes(c, 4), "bigint")
    assert [bytes(b) for b in encoded] == [v.to_bytes(4, "big", signed=True) for v in values]
    df = spark.createDataFrame([(bytes(b),) for b in encoded], "b binary")
    assert [r[0] for r in df.select(bytes_to_int(F.col("b"), 4)).collect()] == values


def test_wrong_widths_are_null(spark):
    df = spark.createDataFrame([(b"\x00\x00\x14",), (b"\x00" * 8,), (b"",), (b"\x00\x00\x00\x0a",)], "b binary")
    assert [r[0] for r in df.select(bytes_to_int(F.col("b"), 4)).collect()] == [None, None, None, 10]


def test_order_price_is_rounded_once(spark):
    from logweave.operators.payloads import decode_orders
    from logweave.sources.topics import RECORD_SCHEMA
    from tests.conftest import record_rows

    prices = ["2.0149999999999997", "2.015", "2.005", '"7.1"', "1e2"]
    rows = [("k", '{"id":"k","price":%s}' % p, 0, n) for n, p in enumerate(prices)]
    out = decode_orders(spark.createDataFrame(record_rows(rows), RECORD_SCHEMA)).orderBy("offset").collect()
    assert [str(r.price) for r in out] == ["2.01", "2.02", "2.01", "7.10", "100.00"]


def test_fold_state_may_hold_decimals(spark):
    from logweave.operators.fold import _state_fields

    assert _state_fields("total decimal(18,2), n bigint") == ["total", "n"]
