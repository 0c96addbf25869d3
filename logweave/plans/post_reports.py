"""Reports on indexed posts: daily mentions of tracked terms, and a ranked search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.instants import utc_date
from logweave.functions.jsonvalues import json_text
from logweave.functions.text import word_runs
from logweave.operators.payloads import post_id
from logweave.operators.tables import latest_per_key
from logweave.plans.tweets import FEED_SQL, ORDER, TOPIC, TRACKED_TERMS, posts
from logweave.sources.topics import read_topic, spread

# How much repetitions of a term and the length of a post count in a search.
REPETITION, LENGTH = 1.2, 0.75
HITS = 10


def current_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each post's latest record: ``id``, ``timestamp``, ``author`` and ``words`` (lower case, with repeats).

    Copies of a record tie, so they need no removal of their own.
    """
    v = F.col("_v")
    words = F.filter(word_runs(json_text(v, "$.text")), lambda w: w != "")
    rows = posts(spread(read_topic(spark, source_dir, TOPIC))).select(
        post_id(v).alias("id"), *ORDER, json_text(v, "$.user.id_str").alias("author"), words.alias("words"))
    return latest_per_key(rows.where(F.col("id").isNotNull()), ["id"], ORDER)


def _terms(terms: list[str]) -> Column:
    return F.array(*[F.lit(t.lower()) for t in terms])


def term_mentions_daily(spark: SparkSession, source_dir: str, terms: list[str] = TRACKED_TERMS) -> DataFrame:
    """Per UTC date and term: posts that mention it, and how many authors wrote them."""
    mentions = current_posts(spark, source_dir).select(
        utc_date(F.col("timestamp")).alias("date"), "author", F.explode(F.array_intersect("words", _terms(terms))).alias("term"))
    # Summed per author first, so a term that everyone mentions is spread by author.
    return (mentions.groupBy("date", "term", "author").agg(F.count(F.lit(1)).alias("posts"))
            .groupBy("date", "term").agg(F.sum("posts").alias("posts"), F.count("author").alias("authors")))


def search(found: DataFrame, terms: list[str], hits: int = HITS) -> DataFrame:
    """The ``hits`` best posts for each term, as a search index ranks them (BM25).

    ``found`` has ``id`` and ``words``.  A term weighs more the fewer posts have it; a
    post scores higher the more often it has the term, and the shorter it is.  Equal
    scores rank by id.  The numbers of all posts come to one row per term, and only
    the best posts of each input split are shuffled.
    """
    counted = (found.where(F.size("words") > 0).select("id", F.size("words").alias("w"), "words", F.explode(_terms(terms)).alias("term"))
               .select("id", "w", "term", F.size(F.filter("words", lambda x: x == F.col("term"))).alias("f")))
    totals = counted.groupBy("term").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("f") > 0).alias("n"), F.avg("w").alias("a"))
    rarity = F.log(1 + (F.col("posts") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    # From left to right, with rounded factors, so that scores equal the formula's to the last digit.
    fixed, by_length = round(REPETITION * (1 - LENGTH), 12), round(REPETITION * LENGTH, 12)
    weight = F.col("f") + F.lit(fixed) + F.lit(by_length) * F.col("w") / F.col("a")
    scored = counted.where("f > 0").join(totals, "term").select(
        "term", "id", (rarity * (REPETITION + 1) * F.col("f") / weight).alias("score"))
    best = Window.partitionBy("term").orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= hits).select("term", "rank", "id", "score")


def post_search(spark: SparkSession, source_dir: str, terms: list[str] = TRACKED_TERMS) -> DataFrame:
    """The ten most relevant posts for each term."""
    return search(current_posts(spark, source_dir).select("id", "words"), terms)


# DuckDB SQL computing the same results, used by the tests as an independent
# check.
_POSTS = FEED_SQL + r"""
, latest AS (
  SELECT json_extract_string(js, '$.id_str') AS id, timestamp, json_extract_string(js, '$.user.id_str') AS author,
         list_filter(regexp_split_to_array(lower(txt), '[^\p{L}\p{N}_]+'), lambda x: x <> '') AS words
  FROM p WHERE json_type(js, '$.id_str') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1
), terms AS (SELECT unnest(['usa', 'bitcoin', 'politics', 'sport']) AS term
)
"""

TERM_MENTIONS_DAILY_SQL = _POSTS + r"""
SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS date, term, count(*) AS posts, count(DISTINCT author) AS authors
FROM latest JOIN terms ON list_contains(words, term) GROUP BY ALL
"""

POST_SEARCH_SQL = _POSTS + r"""
, counted AS (
  SELECT term, id, len(words) AS w, len(list_filter(words, lambda x: x = term)) AS f FROM latest, terms WHERE len(words) > 0
), totals AS (
  SELECT *, count(*) OVER (PARTITION BY term) AS total, count(*) FILTER (f > 0) OVER (PARTITION BY term) AS n,
         avg(w) OVER (PARTITION BY term) AS a
  FROM counted
), scored AS (
  SELECT term, id, ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2::DOUBLE * f / (f + 0.3::DOUBLE + 0.9::DOUBLE * w / a) AS score
  FROM totals WHERE f > 0
)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY round(score, 12) DESC, id) AS INTEGER) AS rank, id, score
FROM scored QUALIFY rank <= 10
"""
