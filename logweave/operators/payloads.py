"""Decoding and encoding record payloads as whole-table jobs.

Every decoder returns one row per input row with an ``error`` column: null
for accepted rows, a short reason for rejects, whose decoded fields are null.
Callers keep, drop or fail on rejects.  JSON is parsed once per record into a
VARIANT and fields are read from it; everything stays in Spark's JVM
expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.binary import bytes_to_int, int_to_bytes
from logweave.functions.instants import iso_instant_millis
from logweave.functions.jsonvalues import (
    is_numeric_text, json_has, json_kind, json_text, truncated_number, with_column, with_json)
from logweave.functions.text import lower_text, split_fields
from logweave.sources.topics import utf8

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def _first_error(*cases: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in cases:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


# ---------------------------------------------------------------- transactions

def decode_transactions(records: DataFrame) -> DataFrame:
    """Bank transactions: JSON ``{"name", "amount", "time"}`` keyed by account.

    A value that is not a JSON object (malformed, an array, a scalar) is a
    reject.

    The record key is the account; the JSON name is ignored.  amount is an
    integer, a fraction or a numeric string truncated toward zero, and JSON
    null or other text counts as 0; beyond 32 bits it is a reject.  time is an
    ISO-8601 instant with a Z, kept as epoch milliseconds (floored).
    Output: partition, offset, key, amount (bigint), time_ms, time, error.
    """
    # Types do not matter here (a number and a numeric string read alike), so
    # the document is parsed into a map of field texts: one parse gives both
    # the presence of a field (even when JSON null) and its text.
    parsed = with_column(records, "_m", F.from_json(
        utf8("value"), "map<string,string>", {"allowSingleQuotes": "false"}))
    m = F.col("_m")
    # Each step reads the previous step's columns, so every field is converted
    # once per record.
    fields = parsed.select(
        "partition", "offset", utf8("key").alias("key"),
        F.col("value").isNull().alias("_no_value"), m.isNull().alias("_bad_json"),
        F.coalesce(F.map_contains_key(m, "amount"), F.lit(False)).alias("_has_amount"),
        F.coalesce(F.map_contains_key(m, "time"), F.lit(False)).alias("_has_time"),
        F.try_element_at(m, F.lit("amount")).alias("_amount_text"),
        iso_instant_millis(F.try_element_at(m, F.lit("time"))).alias("_time_ms"))
    typed = fields.select(
        "*", is_numeric_text(F.col("_amount_text")).alias("_numeric"),
        truncated_number(F.col("_amount_text")).alias("_trunc"))
    numeric, trunc = F.col("_numeric"), F.col("_trunc")
    error = _first_error(
        (F.col("key").isNull(), "null key"),
        (F.col("_no_value"), "null value"),
        (F.col("_bad_json"), "not a json object"),
        (~F.col("_has_amount"), "no amount field"),
        (~F.col("_has_time"), "no time field"),
        (numeric & ~F.coalesce(trunc.between(INT32_MIN, INT32_MAX), F.lit(False)),
         "amount beyond 32 bits"),
        (F.col("_time_ms").isNull(), "invalid time"),
    )
    # A filter on ``error`` (accepted rows) stays above this generator instead
    # of being pushed down with the whole decoding copied into it.
    checked = with_column(typed, "error", error)
    ok = F.col("error").isNull()
    out = checked.select(
        "partition", "offset", "key",
        F.when(ok, F.when(numeric, trunc).otherwise(F.lit(0)).cast("bigint")).alias("amount"),
        F.when(ok, F.col("_time_ms")).alias("time_ms"),
        "error")
    return out.withColumn("time", F.timestamp_millis("time_ms"))


# ---------------------------------------------------------------- delimited pairs

def decode_pairs(records: DataFrame, key_field: str = "user",
                 value_field: str = "color") -> DataFrame:
    """``user,colour`` lines as a lower-cased pair; null values are skipped.

    Lines are split at commas with trailing empty fields dropped; a line
    without a comma or with fewer than two fields left is a reject.  Fields
    are not trimmed, further fields are ignored and an empty user is valid.
    Output: partition, offset, user, color, error.
    """
    text = utf8("value")
    fields = split_fields(text, ",")
    rows = with_column(records.where(F.col("value").isNotNull()), "_fields", fields)
    checked = with_column(rows, "error", F.when(~text.contains(","), F.lit("no comma"))
                          .when(F.size("_fields") < 2, F.lit("fewer than two fields")))
    ok = F.col("error").isNull()
    return checked.select("partition", "offset",
                          F.when(ok, lower_text(F.get("_fields", 0))).alias(key_field),
                          F.when(ok, lower_text(F.get("_fields", 1))).alias(value_field),
                          "error")


# ---------------------------------------------------------------- orders

ORDER_FIELDS = ["id", "customerId", "state", "product", "quantity", "price"]
ORDER_STATES = ["CREATED", "VALIDATED", "FAILED", "SHIPPED"]
PRODUCTS = ["JUMPERS", "UNDERPANTS", "STOCKINGS"]

_INT_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def decode_orders(records: DataFrame, keep_value: bool = False) -> DataFrame:
    """Order records as typed columns; null values are skipped.

    A valid order is a JSON object whose fields are among id, customerId,
    state, product, quantity and price; state and product must be one of the
    known names (case-sensitive); quantity is a 32-bit integer or its string;
    price is a number or numeric string rounded half up to cents; customerId
    is a 64-bit integer.  Missing or null fields are null.
    Output: partition, offset, id, customer_id, state, product, quantity,
    price, error (and the raw ``value`` text with ``keep_value``).
    """
    parsed = with_json(records.where(F.col("value").isNotNull()), utf8("value"), "_v")
    v = F.col("_v")
    fields = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
    unknown = F.size(F.array_except(fields, F.array(*[F.lit(f) for f in ORDER_FIELDS])))

    def kind(path: str) -> Column:
        return json_kind(v, path)

    def absent(path: str) -> Column:
        return F.coalesce(kind(path) == "VOID", F.lit(True))

    id_kind = kind("$.id")
    id_ok = absent("$.id") | id_kind.isin("STRING", *_INT_KINDS)

    cust_kind = kind("$.customerId")
    cust_ok = absent("$.customerId") | cust_kind.isin(*_INT_KINDS)

    state_text = json_text(v, "$.state")
    state_ok = absent("$.state") | ((kind("$.state") == "STRING")
                                    & state_text.isin(*ORDER_STATES))
    product_text = json_text(v, "$.product")
    product_ok = absent("$.product") | ((kind("$.product") == "STRING")
                                        & product_text.isin(*PRODUCTS))

    qty_text = json_text(v, "$.quantity")
    qty_kind = kind("$.quantity")
    qty_value = qty_text.try_cast("bigint")
    qty_ok = absent("$.quantity") | (
        (qty_kind.isin(*_INT_KINDS)
         | ((qty_kind == "STRING") & qty_text.rlike(r"^[+-]?[0-9]+$")))
        & F.coalesce(qty_value.between(INT32_MIN, INT32_MAX), F.lit(False)))

    price_text = json_text(v, "$.price")
    price_numeric = is_numeric_text(price_text)
    # Only the third decimal decides: cutting the text there first keeps
    # 2.0149999999999997 from being rounded twice.
    price_cut = F.regexp_replace(price_text, r"^([+-]?[0-9]*\.[0-9]{3})[0-9]+$", "$1")
    price_value = F.round(price_cut.try_cast("decimal(38,10)"), 2).try_cast("decimal(18,2)")
    price_ok = absent("$.price") | (price_numeric & price_value.isNotNull()
                                    & ~kind("$.price").isin("BOOLEAN"))

    error = _first_error(
        (v.isNull(), "malformed json"),
        (fields.isNull(), "not a json object"),
        (unknown > 0, "unknown field"),
        (~id_ok, "bad id"),
        (~cust_ok, "bad customerId"),
        (~state_ok, "unknown state"),
        (~product_ok, "unknown product"),
        (~qty_ok, "bad quantity"),
        (~price_ok, "bad price"),
    )
    checked = with_column(parsed, "_error", error)
    ok = F.col("_error").isNull()
    return (checked
            .select("partition", "offset", "timestamp",
                    F.when(ok, json_text(v, "$.id")).alias("id"),
                    F.when(ok, F.try_variant_get(v, "$.customerId", "bigint")).alias("customer_id"),
                    F.when(ok, state_text).alias("state"),
                    F.when(ok, product_text).alias("product"),
                    F.when(ok, qty_value.cast("int")).alias("quantity"),
                    F.when(ok, price_value).alias("price"),
                    F.col("_error").alias("error"),
                    *([utf8("value").alias("value")] if keep_value else [])))


def encode_orders(orders: DataFrame) -> DataFrame:
    """Typed orders as keyed JSON records, null fields written as null.

    The key is the order id; the value holds exactly the six order fields,
    with price as a number with two decimals.
    """
    payload = F.struct(
        F.col("id").alias("id"), F.col("customer_id").alias("customerId"),
        F.col("state").alias("state"), F.col("product").alias("product"),
        F.col("quantity").alias("quantity"), F.col("price").alias("price"))
    return orders.select(
        "partition", "offset", F.col("id").alias("key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


# ---------------------------------------------------------------- binary numbers

def decode_stock(records: DataFrame, products: list[str] = PRODUCTS) -> DataFrame:
    """Stock records: product name keys, 4-byte big-endian integer values.

    A null value is a valid tombstone.  Unknown or differently cased product
    names, null keys and values of another width are rejects.
    Output: partition, offset, product, quantity, error.
    """
    product = utf8("key")
    error = _first_error(
        (F.col("key").isNull(), "null key"),
        (~product.isin(*products), "unknown product"),
        (F.col("value").isNotNull() & (F.length("value") != 4),
         "value is not 4 bytes"),
    )
    checked = with_column(records, "_error", error)
    return checked.select(
        "partition", "offset", "timestamp", product.alias("product"),
        F.when(F.col("_error").isNull(), bytes_to_int(F.col("value"), 4)).alias("quantity"),
        F.col("_error").alias("error"))


def numeric_records(table: DataFrame, key: str, value: str, width: int = 8) -> DataFrame:
    """A (text key, integer value) table as records of UTF-8 keys and binary values."""
    return table.select(F.col(key).cast("binary").alias("key"),
                        int_to_bytes(F.col(value), width).alias("value"))


# ---------------------------------------------------------------- posts

def post_followers(v: Column) -> Column:
    """``user.followers_count`` truncated toward zero; 0 if absent or not a number."""
    return F.coalesce(truncated_number(json_text(v, "$.user.followers_count")),
                      F.lit(0).cast("decimal(38,0)"))


def post_id(v: Column, path: str = "$.id_str") -> Column:
    """The id at ``path``: a string's text or a number's digits, else null."""
    k = json_kind(v, path)
    return F.when(k.isin("STRING", *_INT_KINDS) | k.startswith("DECIMAL"), json_text(v, path))


def is_delete_notice(v: Column) -> Column:
    """A JSON object with a top-level ``delete`` field."""
    return F.coalesce(json_has(v, "$.delete"), F.lit(False))


def deleted_post_id(v: Column) -> Column:
    """The id named by a deletion notice (``delete.status.id_str``)."""
    return json_text(v, "$.delete.status.id_str")


def top_level_field_count(text: Column) -> Column:
    """Distinct top-level field names of a JSON object; null for anything else."""
    keys = F.json_object_keys(text)
    return F.when(keys.isNotNull(), F.size(F.array_distinct(keys)).cast("int"))


# ---------------------------------------------------------------- schema envelopes

def decode_envelope(records: DataFrame) -> DataFrame:
    """Connector records whose JSON value carries a schema beside the payload.

    A value must be an object with ``schema`` and an object ``payload``;
    schemaless or malformed values are rejects.  Payload fields are read by
    name; unknown ones are ignored and missing or null ones are null.
    """
    parsed = with_json(records.where(F.col("value").isNotNull()), utf8("value"), "_v")
    v = F.col("_v")
    payload_kind = json_kind(v, "$.payload")
    error = _first_error(
        (v.isNull(), "malformed json"),
        (~json_has(v, "$.schema"), "no schema"),
        (~F.coalesce(payload_kind.startswith("OBJECT"), F.lit(False)), "payload is not an object"),
    )
    checked = with_column(parsed, "_error", error)
    ok = F.col("_error").isNull()

    def field(path: str, type_: str) -> Column:
        return F.when(ok, F.try_variant_get(v, f"$.payload.{path}", type_))

    return (checked
            .select("partition", "offset",
                    field("Id", "bigint").alias("id"),
                    F.timestamp_millis(field("CreatedAt", "bigint")).alias("created_at"),
                    field("Text", "string").alias("text"),
                    field("Lang", "string").alias("lang"),
                    field("Retweet", "boolean").alias("retweet"),
                    field("Hashtags", "array<string>").alias("hashtags"),
                    field("User.Id", "bigint").alias("user_id"),
                    field("User.ScreenName", "string").alias("screen_name"),
                    field("User.FollowersCount", "int").alias("followers_count"),
                    F.col("_error").alias("error")))


def connect_schema(fields: list[tuple[str, str]], name: str | None = None) -> dict:
    """A non-optional struct schema in the connector's JSON form."""
    schema = {"type": "struct", "fields": [
        {"field": f, "type": t, "optional": False} for f, t in fields], "optional": False}
    if name:
        schema["name"] = name
    return schema


def encode_envelope(table: DataFrame, key: str, fields: list[tuple[str, str]],
                    name: str | None = None) -> DataFrame:
    """Rows as records whose JSON value is ``{"schema": S, "payload": P}``."""
    schema_json = json.dumps(connect_schema(fields, name), separators=(",", ":"))
    payload = F.to_json(F.struct(*[F.col(f) for f, _ in fields]),
                        {"ignoreNullFields": "false"})
    return table.select(
        F.col(key).alias("key"),
        F.concat(F.lit('{"schema":' + schema_json + ',"payload":'), payload,
                 F.lit("}")).alias("value"))
