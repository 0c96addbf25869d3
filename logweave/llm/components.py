"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import store

# Links that one task joins up at a time.
CHUNK = 1 << 18


def _joined(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Each node of these links, linked straight to the smallest node it reaches through them."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    below = root != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays([pa.array(nodes[below]), pa.array(nodes[root[below]])], names=["a", "b"])


def _shorten(links: DataFrame) -> DataFrame:
    """The same groups with fewer links and shorter ways, without a shuffle.

    ``links`` is a stored table.  A task joins up about ``CHUNK`` links, however
    many files they are in; this goes on while it saves a tenth of them.
    """
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append([batch.column(c).to_numpy() for c in ("a", "b")])
            size += batch.num_rows
            if size >= CHUNK:
                yield _joined(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if size:
            yield _joined(*map(np.concatenate, zip(*held)))

    count = links.count()
    while True:
        before, tasks = count, -(-count // CHUNK)
        links = store(links.select("a", "b").coalesce(max(1, tasks)).mapInArrow(shorten, "a long, b long"), "components")
        count = links.count()
        if tasks <= 1 or count * 10 > before * 9:
            return links


def _finished(links: DataFrame) -> bool:
    """Whether every node hangs below one other, and nothing hangs below it."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("above")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("above")))
    return ends.groupBy("node").agg(F.min("above").alias("low"), F.max("above").alias("high")).where("low <> high").isEmpty()


def _lowest(links: DataFrame) -> DataFrame:
    """Per node, the smallest of itself and its neighbours.

    Stored, so that the joins with it can split a node that has very many links.
    """
    return store(links.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low")), "components_lowest")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node.

    ``links`` has two bigint columns ``a`` and ``b`` without nulls, in either
    direction, repeated or not; a link of a node with itself counts for nothing.
    Each round joins up the links that lie together, hangs the larger neighbours
    of a node below its smallest neighbour, then the rest; the number of rounds
    grows with the logarithm of a group's width.  Rounds go through stored
    tables.  Without links the result is empty.
    """
    links = _shorten(store(links, "links"))
    while not _finished(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = store(both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .distinct(), "components")
        low = _lowest(links)
        links = _shorten(store(links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                               .unionByName(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "components"))
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
