"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logweave.session import run_dir

# Rows may hold packed arrays of megabytes; small row groups bound what a reader holds.
ROW_GROUP_BYTES = 16 << 20
# Spark removes a query's shuffle files when the query ends, not when its plan is garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def _dropped_shuffles(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from the files, also after executors are lost, and
    work that feeds several steps is done once.  As nothing reads the shuffles
    behind them again, those leave the disk at once.
    """
    spark = df.sparkSession
    path = run_dir(spark, f"llm/{job}")
    with _dropped_shuffles(spark):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
