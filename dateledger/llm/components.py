"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dateledger.llm.common import save_table

#: A node is a hub if more than this many edges lead to it, and more than one of ``HUBS`` parts of all edges.
HUB = 10_000
HUBS = 1_000

#: Edges that a task gathers before it joins them to its groups.
GATHER = 1 << 18


def least_of_each(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the edges but the least of each connected group, and that least node."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    ends, root = at.reshape(2, -1), np.arange(len(nodes))
    while True:
        tops = root[ends]
        apart = tops[0] != tops[1]
        if not apart.any():
            break
        ends, tops = ends[:, apart], tops[:, apart]
        np.minimum.at(root, tops.max(axis=0), tops.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    below = root != np.arange(len(nodes))
    return nodes[below], nodes[root[below]]


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges ``a, b`` of a task by one from every node to the least one it leads to there.

    The task holds its nodes and a bounded number of edges.
    """
    held, n = [(np.empty(0, np.int64), np.empty(0, np.int64))], 0
    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        n += batch.num_rows
        if n > max(GATHER, len(held[0][0])):
            held, n = [least_of_each(*map(np.concatenate, zip(*held)))], 0
    yield pa.RecordBatch.from_arrays([*map(pa.array, least_of_each(*map(np.concatenate, zip(*held))))], ["a", "b"])


def _lift(edges: DataFrame, hub: int | None = None) -> DataFrame:
    """Lead each edge ``a, b`` on to the least node that ``b`` has an edge to.

    The edges to hubs, nodes that more than ``hub`` edges lead to, do not meet in one
    task: there are few hubs, so what they lead to is sent to every task.
    """
    up = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("up"))
    lifted = lambda rows, above: rows.join(above, "b", "left").select("a", F.coalesce("up", "b").alias("b"))
    if hub is None:
        return lifted(edges, up)
    hubs = F.broadcast(save_table(edges.groupBy("b").count().filter(F.col("count") > hub).join(up, "b", "left")
                                  .select("b", "up"), "hubs"))
    return lifted(edges.join(hubs, "b", "left_semi"), hubs).union(lifted(edges.join(hubs, "b", "left_anti"), up))


def _gather(edges: DataFrame) -> DataFrame:
    """Lead each node, and all that it has an edge to, to the least of them."""
    least = F.min("b").over(Window.partitionBy("a"))
    ends = F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
    return edges.withColumn("least", least).select(F.inline(ends)).filter("a <> b")


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a, b``); the root is the component's least node.

    In each round a task first replaces the edges it reads by one for every node, to
    the least node that it leads to there.  So a node has at most one edge from each
    task.  Then edges are led on by one step, and all that a node leads to is led to the
    least of it.  This ends when every node leads straight to its root; the number of
    rounds grows with the logarithm of the longest chain.  Repeated edges and edges
    from a node to itself change nothing; a node without another has no row, and a
    table without edges gives none.
    """
    edges = save_table(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "edges")
    both = F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("root")),
                            F.struct(F.col("b").alias("node"), F.col("b").alias("root"))))
    while True:
        # a root leads to itself only; a node that leads to several, or to one that is no root, is not settled
        total, most, unsettled = (
            edges.select(both).groupBy("node")
            .agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
            .agg(F.sum("n"), F.max("n"), F.count_if(F.col("low") < F.col("high"))).first())
        if not unsettled:
            return edges.select(both).distinct()
        hub = max(HUB, total // 2 // HUBS)
        edges = save_table(_gather(_lift(edges.mapInArrow(contract, "a long, b long"), hub if most > hub else None)), "edges")
