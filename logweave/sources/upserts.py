"""An index of documents addressed by id, written in bulk batches.

A batch writes the latest document per id it holds.  Reading the index keeps,
per id, the document latest in record order across all batches, so a
repeated id replaces the whole document and a replayed batch changes
nothing.  A batch with no documents writes nothing; a batch holding a
document that cannot be indexed fails as a whole, before any of it is
visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.tables import latest_per_key
from logweave.sources.sinks import read_batches, write_batch


def upsert_batch(docs: DataFrame, root: str, batch_id: int, id_col: str,
                 order: list[str], deletes: DataFrame | None = None) -> bool:
    """Write one batch of documents (and optional deletions) to the index at ``root``.

    ``docs`` holds ``id_col``, the ``order`` columns and the document columns;
    ``deletes`` holds ``id_col`` and ``order`` for ids to remove.  Returns
    False for an empty batch, which writes nothing.
    """
    rows = docs.withColumn("_deleted", F.lit(False))
    if deletes is not None:
        blank = [F.lit(None).cast(docs.schema[c].dataType).alias(c)
                 for c in docs.columns if c not in (id_col, *order)]
        rows = rows.unionByName(deletes.select(id_col, *order, *blank)
                                .withColumn("_deleted", F.lit(True)))
    if rows.isEmpty():
        return False
    checked = rows.withColumn(
        id_col, F.when(F.col(id_col).isNull(),
                       F.raise_error(F.lit("document without an id"))).otherwise(F.col(id_col)))
    write_batch(latest_per_key(checked, [id_col], order), root, batch_id)
    return True


def read_index(spark: SparkSession, root: str, id_col: str, order: list[str],
               since: int | None = None, schema: str | None = None) -> DataFrame:
    """The current documents: per id the latest entry, absent if it is a deletion.

    ``since`` skips batches before a compaction (see :func:`compact_index`);
    the batch-id filter prunes whole folders.  With ``schema`` (the document
    columns) an index that has never been written reads as empty.
    """
    entries = read_batches(spark, root, None if schema is None else schema + ", _deleted boolean")
    if since is not None:
        entries = entries.where(F.col("batch_id") >= since)
    entries = entries.drop("batch_id")
    latest = latest_per_key(entries, [id_col], order)
    return latest.where(~F.col("_deleted")).drop("_deleted")


def compact_index(spark: SparkSession, root: str, id_col: str, order: list[str],
                  batch_id: int) -> None:
    """Fold the index into one batch holding only its current entries.

    Written as batch ``batch_id`` (use a number above every existing batch);
    reads then only need entries from that batch on, see ``since``.
    Deletions are kept so that older documents stay deleted.
    """
    entries = read_batches(spark, root).drop("batch_id")
    write_batch(latest_per_key(entries, [id_col], order), root, batch_id)
