"""Users per favourite colour from ``user,colour`` votes.

A vote is split at commas (trailing empty fields dropped); the user and the
colour are lower-cased but not trimmed.  Only green, blue and red are
colours; an invalid vote is dropped before it can replace an earlier valid
one.  A user's colour is that of their latest valid vote in (partition,
offset) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import lower_text
from logweave.operators.payloads import decode_pairs, numeric_records
from logweave.operators.scan import offset_block
from logweave.operators.tables import regroup_changelog, regroup_counts
from logweave.session import run_dir
from logweave.sources.sinks import write_table
from logweave.sources.topics import distinct_records, read_topic, utf8

TOPIC = "color_votes"
# The colours a vote may name, compared exactly after lower-casing.
COLORS = ["green", "blue", "red"]


def valid_votes(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("error").isNull() & F.col("color").isin(*COLORS))


def color_counts(votes: DataFrame) -> DataFrame:
    """color, count of users whose latest valid vote names it (0 if emptied)."""
    return regroup_counts(votes.select("user", "color", "partition", "offset"),
                          "user", "color", ["partition", "offset"])


def color_changelog(votes: DataFrame) -> DataFrame:
    """Every change of a colour's count; repeated deliveries of a vote count once."""
    return regroup_changelog(votes, "user", "color", ["partition", "offset"],
                             offset_block(), offset_block(), dedupe=True)


def favourite_color(spark: SparkSession, source_dir: str) -> DataFrame:
    """Colour counts, written with the rejected votes set aside.

    Copies of a vote need no removal here: the latest vote per user and the
    set of colours are the same with or without them.
    """
    out = run_dir(spark, "favourite_color")
    pairs = decode_pairs(read_topic(spark, source_dir, TOPIC))
    write_table(distinct_records(pairs.where(F.col("error").isNotNull()), "error"),
                f"{out}/rejects")
    return write_table(color_counts(valid_votes(pairs)), f"{out}/counts")


def favourite_color_changelog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each colour count change per valid vote: old colour (step 0), new (step 1)."""
    return color_changelog(valid_votes(decode_pairs(read_topic(spark, source_dir, TOPIC))))


def publish_color_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Colour counts as records: UTF-8 colour keys, 8-byte big-endian values."""
    pairs = decode_pairs(read_topic(spark, source_dir, TOPIC))
    out = numeric_records(color_counts(valid_votes(pairs)), "color", "count", width=8)
    return write_table(out, f"{run_dir(spark, 'publish_color_counts')}/topic")


def filter_contains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vote records whose value contains a comma, unchanged."""
    records = distinct_records(read_topic(spark, source_dir, TOPIC), "value")
    text = utf8("value")
    return records.where(text.contains(",")).select("partition", "offset", text.alias("value"))


def filter_allowlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed votes whose colour is exactly green, blue or red."""
    pairs = decode_pairs(distinct_records(read_topic(spark, source_dir, TOPIC), "value"))
    return valid_votes(pairs).select("partition", "offset", "user", "color")


def select_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vote records re-keyed by the lower-cased text before the first comma."""
    records = distinct_records(read_topic(spark, source_dir, TOPIC), "value")
    text = utf8("value")
    return (records.where(text.contains(","))
            .select("partition", "offset",
                    lower_text(F.substring_index(text, ",", 1)).alias("key"),
                    text.alias("value")))


def ingest_delimited_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vote line as a lower-cased (user, color) pair or a reject."""
    records = distinct_records(read_topic(spark, source_dir, TOPIC), "value")
    return decode_pairs(records).select("partition", "offset", "user", "color", "error")


# DuckDB SQL computing the same results, used by the tests as an independent
# check.  The lower-casing is adjusted to the full Unicode mapping (final
# sigma, dotted capital I), which DuckDB's lower() lacks.
_LOWER = (r"lower(regexp_replace(replace({x}, 'İ', 'i' || chr(775)), "
          r"'(\p{{L}})Σ([^\p{{L}}]|$)', '\1ς\2', 'g'))")

_VOTES = r"""
WITH rec AS (
  SELECT DISTINCT partition, "offset", decode(value) AS t FROM color_votes WHERE value IS NOT NULL
), split AS (
  SELECT partition, "offset", t, regexp_replace(t, ',+$', '') AS s FROM rec
), pairs AS (
  SELECT partition, "offset", t, s, string_split(s, ',') AS f FROM split
), parsed AS (
  SELECT partition, "offset",
         CASE WHEN NOT contains(t, ',') THEN 'no comma'
              WHEN s = '' OR len(f) < 2 THEN 'fewer than two fields' END AS error,
         f
  FROM pairs
), votes AS (
  SELECT partition, "offset", error,
         CASE WHEN error IS NULL THEN LOWER_USER END AS "user",
         CASE WHEN error IS NULL THEN LOWER_COLOR END AS color
  FROM parsed
), valid AS (
  SELECT * FROM votes WHERE error IS NULL AND color IN ('green', 'blue', 'red')
)
""".replace("LOWER_USER", _LOWER.format(x="f[1]")).replace("LOWER_COLOR", _LOWER.format(x="f[2]"))

INGEST_DELIMITED_PAIRS_SQL = _VOTES + 'SELECT partition, "offset", "user", color, error FROM votes'

FILTER_ALLOWLIST_SQL = _VOTES + 'SELECT partition, "offset", "user", color FROM valid'

FAVOURITE_COLOR_SQL = _VOTES + r"""
, cur AS (
  SELECT "user", color FROM valid
  QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY partition DESC, "offset" DESC) = 1
)
SELECT c.color, count(cur."user") AS count
FROM (SELECT DISTINCT color FROM valid) c LEFT JOIN cur ON cur.color = c.color
GROUP BY c.color
"""

FAVOURITE_COLOR_CHANGELOG_SQL = _VOTES + r"""
, moves AS (
  SELECT partition, "offset", color,
         lag(color) OVER (PARTITION BY "user" ORDER BY partition, "offset") AS prev
  FROM valid
), deltas AS (
  SELECT partition, "offset", 0 AS step, prev AS color, -1 AS delta FROM moves WHERE prev IS NOT NULL
  UNION ALL
  SELECT partition, "offset", 1 AS step, color, 1 AS delta FROM moves
)
SELECT partition, "offset", CAST(step AS INTEGER) AS step, color,
       CAST(sum(delta) OVER (PARTITION BY color ORDER BY partition, "offset", step
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM deltas
"""

FILTER_CONTAINS_SQL = r"""
SELECT DISTINCT partition, "offset", decode(value) AS value
FROM color_votes WHERE value IS NOT NULL AND contains(decode(value), ',')
"""

SELECT_KEY_SQL = r"""
SELECT partition, "offset", LOWERED AS key, v AS value
FROM (SELECT DISTINCT partition, "offset", decode(value) AS v FROM color_votes
      WHERE value IS NOT NULL AND contains(decode(value), ','))
""".replace("LOWERED", _LOWER.format(x="split_part(v, ',', 1)"))

PUBLISH_COLOR_COUNTS_SQL = (
    "SELECT encode(color) AS key, from_hex(lpad(hex(count), 16, '0')) AS value FROM ("
    + FAVOURITE_COLOR_SQL + ")")
