"""Starting queries and reading what their sinks hold."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logweave.sources.sinks import write_batch


def batch_writer(root: str, prepare: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch under its batch id.

    Empty batches write nothing.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        out = prepare(df, batch_id) if prepare else df
        if out.isEmpty():
            return
        write_batch(out, root, batch_id)
    return write


def start_update_query(df: DataFrame, root: str, checkpoint: str, name: str | None = None,
                       available_now: bool = True,
                       prepare: Callable[[DataFrame, int], DataFrame] | None = None) -> StreamingQuery:
    """An update-mode query whose changed rows go to the per-batch sink at ``root``."""
    writer = (df.writeStream.outputMode("update")
              .foreachBatch(batch_writer(root, prepare))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_append_query(df: DataFrame, path: str, checkpoint: str,
                       partition_by: list[str] | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """An append-mode query into Spark's Parquet file sink (exactly once)."""
    writer = (df.writeStream.outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed everything, or fail."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
