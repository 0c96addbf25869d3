"""Secrets in texts, told apart by how many owners share a value.

Candidates are found by patterns; every distinct value is then counted over the
whole corpus, by repositories and by owners that hold it.  A value that many
owners have is a copied example; one that stays with a single owner looks live.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import read_table, store

# Kinds in the order in which spans at one place are listed: pattern, the
# group that holds the secret value, and its least length.
KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
SHARED_OWNERS = 3


def _spans(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of one kind with their places, counted in characters.

    The text between the matches gives the places: a match starts after all
    earlier matches and gaps.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,ord:int,kind:string,end:int,value:string>>").alias("spans"))

    def step(acc: Column, piece: Column) -> Column:
        begin = acc["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["match"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("ord"), F.lit(kind).alias("kind"),
                        end.alias("end"), piece["value"].alias("value"))
        return F.struct(F.coalesce(end, begin).alias("at"), F.when(
            F.length(piece["value"]) >= least, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    # A text without a match is not cut at all.
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(pieces, start, step, lambda acc: acc["spans"])
                  ).otherwise(start["spans"])


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``: every candidate span by start, then kind (see ``KINDS``).

    A null text has none.  Matches of one kind never overlap; matches of
    different kinds may.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn("secrets", F.array_sort(F.concat(
        *(_spans(text, k, *kind) for k, kind in enumerate(KINDS)))))


def secret_ownership(found: DataFrame, repository: str, owner: str,
                     shared_owners: int = SHARED_OWNERS) -> DataFrame:
    """Per distinct secret value (as a hash), the repositories and owners that hold it.

    ``found`` has ``value_hash`` and the two columns.  ``live`` marks values
    held by fewer than ``shared_owners`` owners.  A null owner or repository
    counts as one more.  Counts are built from distinct pairs, so a value
    copied everywhere is reduced before it is shuffled.
    """
    def distinct(column: str, name: str) -> DataFrame:
        return (found.groupBy("value_hash", column).agg(F.lit(1).alias("one"))
                .groupBy("value_hash").agg(F.count("one").alias(name)))

    return (distinct(repository, "repositories").join(distinct(owner, "owners"), "value_hash")
            .withColumn("live", F.col("owners") < shared_owners))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", owner: str = "source") -> DataFrame:
    """Every document with its secret spans, and how many of them look live or copied.

    A document is a repository of its own, its source the owner.  Output: id,
    ``secrets`` (spans), ``n_live`` and ``n_copied``.
    """
    rows = store(find_secrets(docs).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col), F.col(owner).alias("owner"), "secrets"), "secrets")
    found = rows.where(F.size("secrets") > 0).select(
        "row", "owner", F.explode("secrets").alias("span")).select(
        "row", "owner", F.sha2("span.value", 256).alias("value_hash"))
    kinds = (found.join(secret_ownership(found, "row", "owner"), "value_hash")
             .groupBy("row").agg(F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_copied")))
    return rows.join(kinds, "row", "left").select(
        id_col, "secrets", *(F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("n_live", "n_copied")))


def scan_documents_for_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secret spans of the ``documents`` table with digests of their places."""
    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    places = F.array_join(F.transform("secrets", lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *(count(kind) for kind, *_ in KINDS), F.sha2(places, 256).alias("base_sha256"),
        places.alias("spans"), "n_live", "n_copied")
