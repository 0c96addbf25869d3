"""Named readers that take bounded batches of a topic and resume after a stop.

A reader goes over the topic once and deals what it hasn't had yet into batches of
at most ``cap`` records, each stored in a folder of its own.  It then takes one
batch at a time, hands it to a writer, and commits the highest offsets before it
goes on, so the time for a batch doesn't grow with the topic.  Different reader names progress independently, and
a new name starts from the earliest offset.

A reader that stops between a write and its commit plans that batch anew under
the same id, perhaps with other records if more have arrived.  Writers therefore
replace a batch by its id, as :func:`logweave.sources.sinks.write_batch` does.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.scan import Measure, offset_block, running_scan
from logweave.sources.sinks import read_batches, write_batch

COMMIT_SCHEMA = "partition int, offset bigint, last_batch bigint"
# Batches planned with one pass over the topic; the driver holds their offset ranges.
PLANNED_BATCHES = 10_000
# Offsets that are ranked in one task, with whole records.
RANKED_OFFSETS = 1 << 17


@dataclass(frozen=True)
class Batch:
    """Offset ranges (partition, first, last) that together hold ``records`` records."""
    batch_id: int
    ranges: list[tuple[int, int, int]]
    records: int
    path: str

    def of(self, records: DataFrame) -> DataFrame:
        """The batch's records, each once, with the columns of the ``records`` it was planned from."""
        return records.sparkSession.read.schema(records.schema).parquet(self.path)


class NamedReader:
    """Progress of one reader name over one topic, kept under ``root/<name>``."""

    def __init__(self, spark: SparkSession, root: str, name: str, cap: int):
        if cap < 1:
            raise ValueError("cap must be positive")
        self.spark, self.name, self.cap = spark, name, cap
        self.base = f"{root.rstrip('/')}/{name}"

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.base}/commits/*")
        except AnalysisException as err:  # no commit yet: the folder does not exist
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _progress(self) -> tuple[dict[int, int], int]:
        """Committed offset per topic partition (a small table), and the next batch id."""
        rows = self._commits().groupBy("partition").agg(F.max("offset"), F.max("last_batch")).collect()
        return {r[0]: r[1] for r in rows}, max((r[2] + 1 for r in rows), default=0)

    def committed_offsets(self) -> dict[int, int]:
        """Committed high-water offset per topic partition."""
        return self._progress()[0]

    def uncommitted(self, records: DataFrame) -> DataFrame:
        """Records after the committed positions, a predicate that reaches the Parquet scan."""
        committed = self.committed_offsets()
        if not committed:
            return records
        after = reduce(or_, ((F.col("partition") == p) & (F.col("offset") > F.lit(o))
                             for p, o in sorted(committed.items())))
        return records.where(~F.col("partition").isin(*committed) | after)

    def plan(self, records: DataFrame, batches: int = PLANNED_BATCHES) -> list[Batch]:
        """The next ``batches`` batches in (partition, offset) order.

        Their records are stored apart; the driver receives one row per batch and
        partition it touches.
        """
        start = self._progress()[1]
        ranked = running_scan(self.uncommitted(records), [], ["partition", "offset"],
                              offset_block(size=RANKED_OFFSETS), [Measure("_rank", "count", F.lit(1))])
        path = f"{self.base}/planned/{uuid.uuid4().hex}"
        (ranked.where(F.col("_rank") <= self.cap * batches)
         .withColumn("_batch", F.lit(start) + F.floor((F.col("_rank") - 1) / F.lit(self.cap))).drop("_rank")
         .write.partitionBy("_batch").parquet(path))
        rows = (self.spark.read.schema("partition int, offset bigint, _batch bigint").parquet(path)
                .groupBy("_batch", "partition").agg(F.min("offset"), F.max("offset"), F.count(F.lit(1))).collect())
        found: dict[int, list] = {}
        for row in sorted(rows):
            found.setdefault(row[0], []).append(tuple(row[1:]))
        return [Batch(i, [r[:3] for r in ranges], sum(r[3] for r in ranges), f"{path}/_batch={i}")
                for i, ranges in found.items()]

    def commit(self, batch: Batch) -> None:
        """Record that everything up to the end of ``batch`` is written."""
        marks = F.array(*(F.struct(F.lit(p).cast("int").alias("partition"), F.lit(last).cast("bigint").alias("offset"),
                                   F.lit(batch.batch_id).cast("bigint").alias("last_batch")) for p, _, last in batch.ranges))
        (self.spark.range(1, numPartitions=1).select(F.inline(marks)).write
         .mode("errorifexists").parquet(f"{self.base}/commits/{uuid.uuid4().hex}"))

    def run(self, records: DataFrame, write: Callable[[DataFrame, int], None],
            max_batches: int | None = None) -> int:
        """Write and commit batch after batch until caught up; returns the records delivered.

        ``write`` gets a batch and its id and must replace what an earlier
        attempt wrote under that id.
        """
        delivered = done = 0
        while max_batches is None or done < max_batches:
            wanted = PLANNED_BATCHES if max_batches is None else min(PLANNED_BATCHES, max_batches - done)
            planned = self.plan(records, wanted)
            for batch in planned:
                write(batch.of(records), batch.batch_id)
                self.commit(batch)
                delivered += batch.records
            done += len(planned)
            if len(planned) < wanted:
                break
        return delivered

    def kafka_starting_offsets(self, topic: str) -> str:
        """The reader's position as a Kafka ``startingOffsets`` option value."""
        positions = {str(p): o + 1 for p, o in self.committed_offsets().items()}
        return json.dumps({topic: positions}) if positions else "earliest"

    def output_path(self) -> str:
        return f"{self.base}/out"


def read_reader_output(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Everything a reader delivered, each record once, with its ``batch_id``."""
    return read_batches(spark, path, schema)


def scan_run(reader: NamedReader, records: DataFrame, max_batches: int | None = None) -> int:
    """One run of a reader into its own output; returns the number of records delivered."""
    return reader.run(
        records, lambda batch, batch_id: write_batch(
            batch.withColumn("reader", F.lit(reader.name)), reader.output_path(), batch_id), max_batches)
