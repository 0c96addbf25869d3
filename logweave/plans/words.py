"""Word counts over the text-line topic.

A line is lower-cased with the full Unicode mapping and cut at every single
space; trailing empty tokens are dropped, leading and inner ones are words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import lower_text, split_on_spaces
from logweave.operators.payloads import numeric_records
from logweave.operators.scan import time_block
from logweave.operators.tables import running_count
from logweave.session import run_dir
from logweave.sources.sinks import write_table
from logweave.sources.topics import distinct_records, read_topic, utf8

TOPIC = "text_lines"


def tokens(records: DataFrame, lower: bool = True, name: str = "word") -> DataFrame:
    """One row per token: the record's columns plus ``position`` and the token."""
    text = utf8("value")
    if lower:
        text = lower_text(text)
    return (records.where(F.col("value").isNotNull())
            .select("*", F.posexplode(split_on_spaces(text)).alias("position", name))
            .withColumn("position", F.col("position").cast("int")))


def count_words(records: DataFrame) -> DataFrame:
    """word, count over all records (each record must appear once)."""
    return (tokens(records.select("value")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")))


def word_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of every word over all time, written as a table keyed by word."""
    records = distinct_records(read_topic(spark, source_dir, TOPIC), "value")
    return write_table(count_words(records), f"{run_dir(spark, 'word_count')}/counts")


def word_count_changelog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The running count of a word after each occurrence.

    Records are ordered by (timestamp, partition, offset) and tokens by
    position.  The count is a block scan over minute slices, so the most
    frequent word is spread over many tasks.
    """
    records = read_topic(spark, source_dir, TOPIC).select("value", "timestamp", "partition", "offset")
    words = tokens(records).drop("value")
    counted = running_count(words, "word", ["timestamp", "partition", "offset", "position"],
                            time_block(), name="count", dedupe=True)
    return counted.select("partition", "offset", "position", "word",
                          F.col("count").cast("bigint").alias("count"))


def publish_numeric_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final counts as records: UTF-8 word keys, 8-byte big-endian count values."""
    records = distinct_records(read_topic(spark, source_dir, TOPIC), "value")
    out = numeric_records(count_words(records), "word", "count", width=8)
    return write_table(out, f"{run_dir(spark, 'publish_numeric_counts')}/topic")


def map_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line lower-cased, key kept."""
    records = distinct_records(read_topic(spark, source_dir, TOPIC), "key", "value")
    return (records.where(F.col("value").isNotNull())
            .select("partition", "offset", utf8("key").alias("key"),
                    lower_text(utf8("value")).alias("value")))


def flat_map_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line as its space-separated tokens in order (case kept)."""
    records = distinct_records(read_topic(spark, source_dir, TOPIC), "value")
    return tokens(records, lower=False, name="token").select(
        "partition", "offset", "position", "token")


# DuckDB SQL computing the same results, used by the tests as an independent
# check.  DuckDB's lower() has no final-sigma rule and maps İ to a bare i, so
# the text is adjusted first to match the full Unicode lower case.
_LOWER = (r"lower(regexp_replace(replace({x}, 'İ', 'i' || chr(775)), "
          r"'(\p{{L}})Σ([^\p{{L}}]|$)', '\1ς\2', 'g'))")

WORD_COUNT_SQL = r"""
WITH rec AS (
  SELECT DISTINCT partition, "offset", decode(value) AS v FROM text_lines WHERE value IS NOT NULL
), tok AS (
  SELECT unnest(CASE WHEN length(v) > 0 AND length(rtrim(v, ' ')) = 0 THEN []::VARCHAR[]
                     ELSE string_split(rtrim(LOWERED, ' '), ' ') END) AS word
  FROM rec
)
SELECT word, count(*) AS count FROM tok GROUP BY word
""".replace("LOWERED", _LOWER.format(x="v"))

WORD_COUNT_CHANGELOG_SQL = r"""
WITH rec AS (
  SELECT DISTINCT partition, "offset", timestamp, decode(value) AS v
  FROM text_lines WHERE value IS NOT NULL
), tok AS (
  SELECT partition, "offset", timestamp,
         unnest(CASE WHEN length(v) > 0 AND length(rtrim(v, ' ')) = 0 THEN []::VARCHAR[]
                     ELSE string_split(rtrim(LOWERED, ' '), ' ') END) AS word,
         generate_subscripts(CASE WHEN length(v) > 0 AND length(rtrim(v, ' ')) = 0 THEN []::VARCHAR[]
                     ELSE string_split(rtrim(LOWERED, ' '), ' ') END, 1) - 1 AS position
  FROM rec
)
SELECT partition, "offset", CAST(position AS INTEGER) AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY timestamp, partition, "offset", position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM tok
""".replace("LOWERED", _LOWER.format(x="v"))

MAP_VALUES_SQL = r"""
SELECT partition, "offset", decode(key) AS key, LOWERED AS value
FROM (SELECT DISTINCT partition, "offset", key, decode(value) AS v FROM text_lines WHERE value IS NOT NULL)
""".replace("LOWERED", _LOWER.format(x="v"))

FLAT_MAP_VALUES_SQL = r"""
WITH rec AS (
  SELECT DISTINCT partition, "offset", decode(value) AS v FROM text_lines WHERE value IS NOT NULL
), parts AS (
  SELECT partition, "offset",
         CASE WHEN length(v) > 0 AND length(rtrim(v, ' ')) = 0 THEN []::VARCHAR[]
              ELSE string_split(rtrim(v, ' '), ' ') END AS toks
  FROM rec
)
SELECT partition, "offset", CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position,
       unnest(toks) AS token
FROM parts
"""

PUBLISH_NUMERIC_COUNTS_SQL = (
    "SELECT encode(word) AS key, from_hex(lpad(hex(count), 16, '0')) AS value FROM ("
    + WORD_COUNT_SQL + ")")
