"""Text expressions: lower-casing, splitting on spaces, word runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lower_text(col: str | Column) -> Column:
    """Full Unicode lower case without normalisation.

    Spark's ``lower`` applies the complete mapping: a final capital sigma
    becomes ``ς`` and dotted capital ``İ`` becomes ``i`` plus U+0307.
    """
    return F.lower(_c(col))


def split_on_spaces(col: str | Column) -> Column:
    """Tokens cut at every single space (U+0020), trailing empty tokens dropped.

    Leading and inner empty tokens are kept, an empty text gives one empty
    token and an all-space text gives none.  Tabs, newlines and other white
    space stay inside tokens.  ``rtrim`` removes only U+0020.
    """
    c = _c(col)
    trimmed = F.rtrim(c)
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when((F.length(c) > 0) & (F.length(trimmed) == 0),
                  F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


# Maximal runs of Unicode letters, digits and underscore; anything else
# separates words.
NON_WORD = r"[^\p{L}\p{N}_]+"


def word_runs(col: str | Column) -> Column:
    """Lower-cased words of a text, as maximal runs of letters, digits and ``_``."""
    return F.split(lower_text(col), NON_WORD, -1)


def mentions_any(col: str | Column, terms: list[str]) -> Column:
    """True when a lower-cased word run of the text equals one of ``terms``.

    A null text mentions nothing.
    """
    lowered = [t.lower() for t in terms]
    return F.coalesce(
        F.arrays_overlap(word_runs(col), F.array(*[F.lit(t) for t in lowered])),
        F.lit(False))


def split_fields(col: str | Column, sep: str = ",") -> Column:
    """Fields of a delimited text, trailing empty fields dropped.

    ``"bob,"`` gives ``["bob"]`` and ``","`` gives ``[]``; a text without
    trailing separators splits as usual.
    """
    c = _c(col)
    pattern = "[" + sep + "]+$"
    stripped = F.regexp_replace(c, pattern, "")
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when((F.length(c) > 0) & (F.length(stripped) == 0),
                  F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep, -1)))
