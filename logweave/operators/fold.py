"""Folding each key's records in order with a caller-supplied function.

For folds that built-in aggregates cannot express, for example ones that are
not associative.  The caller gives an initial state, a step function
``(state, row) -> state`` and the state's schema; the result has one row per
key with the final state.

Rows are hash-partitioned by key and sorted by (key, order) within each
partition, then streamed through ``mapInArrow`` in batches, the state carried
from one batch to the next.  No key is ever collected into memory as a whole; a
hot key is folded sequentially, which a non-associative fold requires.  When the
fold is associative, passing ``merge`` folds (key, block) ranges in parallel and
then merges the block states in order, so a hot key is spread over many tasks.

Streams are folded by :func:`logweave.streaming.jobs.fold_query` and ``read_fold``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

State = tuple
Step = Callable[[State, dict[str, Any]], State]


def _state_fields(state_schema: str) -> list[str]:
    return StructType.fromDDL(state_schema).fieldNames()


def _fold_sorted(df: DataFrame, key_cols: list[str], init: Callable[[], State], step: Step,
                 state_schema: str) -> DataFrame:
    """Fold runs of rows with equal ``key_cols``; values keep their exact Python form."""
    keys = df.select(*key_cols).schema
    schema = StructType(keys.fields + StructType.fromDDL(state_schema).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def folded(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

        current, state = None, None
        for batch in batches:
            out: list[tuple] = []
            for row in batch.to_pylist():
                k = tuple(row[c] for c in key_cols)
                if k != current:
                    if current is not None:
                        out.append(current + tuple(state))
                    current, state = k, init()
                state = step(state, row)
            if out:
                yield folded(out)
        if current is not None:
            yield folded([current + tuple(state)])

    return df.mapInArrow(run, schema)


def fold_by_key(df: DataFrame, key: str, order: list[str], init: Callable[[], State],
                step: Step, state_schema: str,
                merge: Callable[[State, State], State] | None = None,
                block: list[Column] | None = None) -> DataFrame:
    """One row per key: ``key`` and the state after folding its rows in ``order``."""
    if merge is None:
        return _fold_sorted(df.repartition(key).sortWithinPartitions(key, *order), [key], init, step, state_schema)

    if block is None:
        raise ValueError("merge needs block columns")
    fields = _state_fields(state_schema)
    bnames = [f"_blk{i}" for i in range(len(block))]
    staged = df.select("*", *(c.alias(n) for n, c in zip(bnames, block)))
    partial = _fold_sorted(staged.repartition(key, *bnames).sortWithinPartitions(key, *bnames, *order),
                           [key] + bnames, init, step, state_schema)

    def merge_step(state: State, row: dict[str, Any]) -> State:
        return merge(state, tuple(row[f] for f in fields))

    return _fold_sorted(partial.repartition(key).sortWithinPartitions(key, *bnames), [key], init, merge_step, state_schema)
