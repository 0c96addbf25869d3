"""Small worked examples: each job run end to end on records built here.

All names, profiles, amounts and posts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from logweave.plans import bank, colors, orders, purchases, stock, words
from tests.conftest import T0


def rows_of(df, *cols):
    """Rows as sorted tuples, nulls first."""
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is not None, x) for x in t))


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_word_count_changelog_and_totals(spark, topic_dir):
    src = topic_dir({"text_lines": [(None, "Testing kafka streams", 0, 0),
                                    (None, "Testing kafka streams2", 0, 1),
                                    (None, "Testing kafka streams2", 0, 1)]})  # a repeated delivery
    log = rows_of(words.word_count_changelog(spark, src), "partition", "offset", "position", "word", "count")
    assert log == [(0, 0, 0, "testing", 1), (0, 0, 1, "kafka", 1), (0, 0, 2, "streams", 1),
                   (0, 1, 0, "testing", 2), (0, 1, 1, "kafka", 2), (0, 1, 2, "streams2", 1)]
    totals = rows_of(words.word_count(spark, src), "word", "count")
    assert totals == [("kafka", 2), ("streams", 1), ("streams2", 1), ("testing", 2)]


VOTES = [(None, "sofia,blue", 0, 0), (None, "john,green", 0, 1),
         (None, "sofia,red", 0, 2), (None, "alice,red", 0, 3)]


def test_favourite_color_keeps_emptied_colour(spark, topic_dir):
    src = topic_dir({"color_votes": VOTES})
    assert rows_of(colors.favourite_color(spark, src), "color", "count") == [
        ("blue", 0), ("green", 1), ("red", 2)]
    log = rows_of(colors.favourite_color_changelog(spark, src), "offset", "step", "color", "count")
    assert log == [(0, 1, "blue", 1), (1, 1, "green", 1), (2, 0, "blue", 0), (2, 1, "red", 1),
                   (3, 1, "red", 2)]


def test_favourite_color_edge_votes_each(spark, tmp_path):
    from logweave.sources.topics import RECORD_SCHEMA
    from tests.conftest import record_rows

    cases = {
        "nocomma": [("blue", 0), ("green", 1), ("red", 2)],
        "bob, red": [("blue", 0), ("green", 1), ("red", 2)],
        "bob,,red": [("blue", 0), ("green", 1), ("red", 2)],
        "john,yellow": [("blue", 0), ("green", 1), ("red", 2)],
        "BOB,Red,extra": [("blue", 0), ("green", 1), ("red", 3)],
        ",red": [("blue", 0), ("green", 1), ("red", 3)],
        "bob,": [("blue", 0), ("green", 1), ("red", 2)],
        ",": [("blue", 0), ("green", 1), ("red", 2)],
    }
    for i, (vote, want) in enumerate(cases.items()):
        folder = tmp_path / f"case{i}"
        spark.createDataFrame(record_rows(VOTES + [(None, vote, 0, 4)], "color_votes"), RECORD_SCHEMA) \
            .coalesce(1).write.parquet(str(folder / "color_votes.parquet"))
        assert rows_of(colors.favourite_color(spark, str(folder)), "color", "count") == want, vote


def test_repeated_vote_emits_both_steps(spark, topic_dir):
    src = topic_dir({"color_votes": VOTES + [(None, "alice,red", 0, 4)]})
    log = rows_of(colors.favourite_color_changelog(spark, src), "offset", "step", "color", "count")
    assert log[-2:] == [(4, 0, "red", 1), (4, 1, "red", 2)]


TRANSACTIONS = [
    ("john", '{"name":"john","amount":10,"time":"2019-12-01T10:00:00Z"}', 0, 0),
    ("john", '{"name":"john","amount":25,"time":"2019-12-01T10:00:05.120999Z"}', 0, 1),
    ("john", '{"name":"john","amount":5,"time":"2019-12-01T09:00:00Z"}', 0, 2),
    ("alice", '{"name":"alice","amount":"7","time":"1969-12-31T00:00:00Z"}', 0, 3),
    ("alice", '{"name":"alice","amount":2.9,"time":"2019-12-01T10:00:00Z"}', 0, 4),
    (None, '{"name":"x","amount":1,"time":"2019-12-01T10:00:00Z"}', 0, 5),
    ("bob", '{"name":"bob","amount":1,"time":"2019-12-01"}', 0, 6),
    ("bob", '{"name":"bob","amount":3000000000,"time":"2019-12-01T10:00:00Z"}', 0, 7),
    ("bob", '{"name":"bob","amount":', 0, 8),  # truncated on purpose
    ("carol", '{"name":"carol","amount":null,"time":"2019-12-01T10:00:00Z"}', 0, 9),
    ("carol", '{"name":"carol","amount":"n/a","time":"2019-12-01T10:00:01Z"}', 0, 10),
    ("carol", '{"name":"carol","time":"2019-12-01T10:00:01Z"}', 0, 11),
]


def test_bank_balances(spark, topic_dir):
    src = topic_dir({"bank_transactions": TRANSACTIONS})
    log = rows_of(bank.bank_balance_changelog(spark, src), "offset", "key", "count", "amount", "time")
    assert log == [(0, "john", 1, 10, "2019-12-01T10:00:00Z"),
                   (1, "john", 2, 35, "2019-12-01T10:00:05.120Z"),
                   (2, "john", 3, 40, "2019-12-01T10:00:05.120Z"),
                   (3, "alice", 1, 7, "1970-01-01T00:00:00Z"),
                   (4, "alice", 2, 9, "2019-12-01T10:00:00Z"),
                   (9, "carol", 1, 0, "2019-12-01T10:00:00Z"),
                   (10, "carol", 2, 0, "2019-12-01T10:00:01Z")]
    final = rows_of(bank.bank_balance(spark, src), "key", "count", "amount", "time", "value")
    assert final == [
        ("alice", 2, 9, "2019-12-01T10:00:00Z", '{"count":2,"amount":9,"time":"2019-12-01T10:00:00Z"}'),
        ("carol", 2, 0, "2019-12-01T10:00:01Z", '{"count":2,"amount":0,"time":"2019-12-01T10:00:01Z"}'),
        ("john", 3, 40, "2019-12-01T10:00:05.120Z",
         '{"count":3,"amount":40,"time":"2019-12-01T10:00:05.120Z"}')]
    rejects = {r.offset: r.error for r in bank.ingest_transactions(spark, src).collect() if r.error}
    assert set(rejects) == {5, 6, 7, 8, 11}


def profile_topics():
    # seq is the offset and the second of the timestamp in both topics.
    users = [("john", "First=John,Last=Doe,Email=mail", 0, 1),
             ("john", "First=Johny,Last=Updated Doe,Email=mail222", 0, 4),
             ("sofia", "First=Sofia,Last=Last,Email=mail2", 0, 7),
             ("sofia", None, 0, 9),
             ("alice", "First=Alice,Last=Alice,Email=mail2", 0, 10),
             ("alice", None, 0, 11)]
    buys = [("john", "Apples and bananas (1)", 0, 2), ("bob", "Test purchase (2)", 0, 3),
            ("john", "Orange (3)", 0, 5), ("sofia", "Computer (4)", 0, 6),
            ("sofia", "Book (4)", 0, 8), ("alice", "some stuff (5)", 0, 12)]
    return {"profile_updates": users, "purchase_events": buys}


def test_enrichment_snapshot_and_asof(spark, topic_dir):
    src = topic_dir(profile_topics())
    johny = "UserInfo=[First=Johny,Last=Updated Doe,Email=mail222]"
    left = dict(rows_of(purchases.enrich_purchases_left(spark, src), "offset", "value"))
    assert left == {2: f"Purchase=Apples and bananas (1), {johny}",
                    3: "Purchase=Test purchase (2), UserInfo=null",
                    5: f"Purchase=Orange (3), {johny}",
                    6: "Purchase=Computer (4), UserInfo=null",
                    8: "Purchase=Book (4), UserInfo=null",
                    12: "Purchase=some stuff (5), UserInfo=null"}
    assert [r[0] for r in rows_of(purchases.enrich_purchases_inner(spark, src), "offset")] == [2, 5]
    asof = dict(rows_of(purchases.enrich_purchases_asof_left(spark, src), "offset", "value"))
    assert asof[2] == "Purchase=Apples and bananas (1), UserInfo=[First=John,Last=Doe,Email=mail]"
    assert asof[5] == f"Purchase=Orange (3), {johny}"
    assert asof[8] == "Purchase=Book (4), UserInfo=[First=Sofia,Last=Last,Email=mail2]"
    assert asof[6].endswith("UserInfo=null") and asof[12].endswith("UserInfo=null")
    assert [r[0] for r in rows_of(purchases.enrich_purchases_asof_inner(spark, src), "offset")] == [2, 5, 8]
    both = rows_of(purchases.enrich_purchases(spark, src), "output", "offset")
    assert both == [("inner", 2), ("inner", 5)] + [("left", o) for o in (2, 3, 5, 6, 8, 12)]
    table = rows_of(purchases.latest_by_key(spark, src), "key", "offset")
    assert table == [("john", 4)]
    compacted = rows_of(purchases.compact_changelog_job(spark, src), "key", "offset")
    assert compacted == [("alice", 11), ("john", 4), ("sofia", 9)]


def test_profile_at_same_millisecond_counts(spark, topic_dir):
    same = at(5)
    src = topic_dir({"profile_updates": [("ann", "v1", 1, 0, same)],
                     "purchase_events": [("ann", "Pen (1)", 0, 0, same)]})
    rows = rows_of(purchases.enrich_purchases_asof_inner(spark, src), "value")
    assert rows == [("Purchase=Pen (1), UserInfo=[v1]",)]


POSTS = [
    (None, '{"id_str":"1","text":"Go #USA!","user":{"followers_count":10001}}', 0, 0),
    (None, '{"id_str":"2","text":"usage","user":{"followers_count":10000}}', 0, 1),
    (None, '{"id_str":"3","text":"sport"}', 0, 2),
    (None, '{"id_str":"1","text":"bitcoin","user":{"followers_count":"20000"}}', 0, 3),
    (None, '{"delete":{"status":{"id_str":"2"}}}', 0, 4),
    (None, '{bad', 0, 5),  # malformed on purpose
]


def test_orders(spark, topic_dir):
    sample = '{"id":"0","customerId":20,"state":"CREATED","product":"UNDERPANTS","quantity":3,"price":5.0}'
    src = topic_dir({"order_feed": [
        ("0", sample, 0, 0),
        ("0", '{"id":"0","customerId":20,"state":"VALIDATED","product":"UNDERPANTS","quantity":"3","price":"5.005"}', 0, 1),
        ("1", '{"id":"1","state":', 0, 2),  # truncated on purpose
        ("1", '{"id":"1","state":"LOST"}', 0, 3),
        ("1", '{"id":"1","state":"CREATED","colour":"red"}', 0, 4),
        ("1", '{"id":"1","state":"CREATED","product":"HATS"}', 0, 5),
        ("1", '{"id":"1","state":"created"}', 0, 6),
        ("2", '{"id":"2","state":"CREATED","product":null,"quantity":2}', 0, 7),
    ]})
    typed = {r.offset: r for r in orders.ingest_orders(spark, src).collect()}
    assert typed[0].error is None and str(typed[0].price) == "5.00" and typed[0].quantity == 3
    assert typed[1].quantity == 3 and str(typed[1].price) == "5.01"
    assert all(typed[o].error for o in (2, 3, 4, 5, 6))
    assert typed[7].error is None and typed[7].product is None
    latest = rows_of(orders.latest_order_state(spark, src), "id", "state", "offset")
    assert latest == [("0", "VALIDATED", 1), ("2", "CREATED", 7)]
    assert rows_of(orders.order_state_counts(spark, src), "state", "count") == [
        ("CREATED", 1), ("VALIDATED", 1)]
    published = {r.offset: r.value for r in orders.publish_json(spark, src).collect()}
    assert published[7] == ('{"id":"2","customerId":null,"state":"CREATED","product":null,'
                            '"quantity":2,"price":null}')


def test_stock(spark, topic_dir):
    src = topic_dir({"stock_feed": [
        ("UNDERPANTS", bytes.fromhex("00000014"), 0, 0),
        ("JUMPERS", bytes.fromhex("0000000A"), 0, 1),
        ("JUMPERS", bytes.fromhex("00000A"), 0, 2),
        ("HATS", bytes.fromhex("00000001"), 0, 3),
        ("STOCKINGS", bytes.fromhex("FFFFFFFB"), 0, 4),
        ("UNDERPANTS", None, 0, 5),
    ]})
    table = rows_of(stock.numeric_topic_table(spark, src), "offset", "product", "quantity")
    assert table[:2] == [(0, "UNDERPANTS", 20), (1, "JUMPERS", 10)]
    assert rows_of(stock.stock_levels(spark, src), "product", "quantity") == [
        ("JUMPERS", 10), ("STOCKINGS", -5)]


def test_results_do_not_depend_on_session_time_zone(spark, topic_dir):
    src = topic_dir({"bank_transactions": TRANSACTIONS})
    utc = rows_of(bank.bank_balance_changelog(spark, src), "offset", "time")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = rows_of(bank.bank_balance_changelog(spark, src), "offset", "time")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
