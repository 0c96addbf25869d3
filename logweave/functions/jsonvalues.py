"""Fields of JSON documents, and loosely typed numbers in them.

Producers write numbers as JSON numbers, fractions or numeric strings.  The
readers here accept all three and truncate toward zero, as a lenient JSON
integer accessor does; anything else (text, booleans, objects) is not a
number.  Values are read from a parsed VARIANT, so each document is parsed
once however many fields a job reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number, optionally signed, with optional fraction and exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same without an exponent; its integer part is exact.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?$"


def parse_json(col: str | Column) -> Column:
    """The text parsed as a VARIANT; null when it is not valid JSON."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_parse_json(c)


def with_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per row.

    The expression sits in a generator, which the optimizer does not inline
    into later filters and projections (it does inline plain projections,
    copying costly expressions into each use).
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def with_json(df: DataFrame, text: Column, name: str = "_json") -> DataFrame:
    """Add the parsed VARIANT of ``text`` as column ``name``, parsed once per row."""
    return with_column(df, name, parse_json(text))


def json_text(variant: Column, path: str) -> Column:
    """The value at ``path`` as text: a string's content, a number's digits.

    JSON null and a missing path both give null.
    """
    return F.try_variant_get(variant, path, "string")


def json_has(variant: Column, path: str) -> Column:
    """True when ``path`` exists, even if its value is JSON null."""
    return F.try_variant_get(variant, path, "variant").isNotNull()


def json_kind(variant: Column, path: str) -> Column:
    """Type name of the value at ``path`` (OBJECT<...>, STRING, BIGINT, VOID ...)."""
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def is_numeric_text(text: Column) -> Column:
    return F.coalesce(text.rlike(NUMERIC_TEXT), F.lit(False))


def truncated_number(text: Column) -> Column:
    """A numeric text truncated toward zero, as ``decimal(38,0)``.

    Null when the text is not numeric, or too large for 38 digits.  Plain
    decimals are cut at the point textually, so no rounding can occur.
    """
    int_part = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    scaled = text.try_cast("decimal(38,6)")
    truncated = F.when(scaled >= 0, F.floor(scaled)).otherwise(F.ceil(scaled))
    return (F.when(text.rlike(PLAIN_DECIMAL), int_part.try_cast("decimal(38,0)"))
            .when(text.rlike(NUMERIC_TEXT), truncated.try_cast("decimal(38,0)")))
