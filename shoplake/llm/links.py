"""Connected components of links between rows, found in parts first and then by joins and aggregates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import materialize, ship_code

#: Rows of at most two long columns that are small enough to send to every executor.
BROADCAST_ROWS = 2_000_000


def join_with_few(left: DataFrame, few: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join with a stored side that is usually small: broadcast it if its count allows."""
    return left.join(F.broadcast(few) if few.count() <= BROADCAST_ROWS else few, on, how)


#: Rows of such columns that one task handles quickly.
TASK_ROWS = 50_000
#: Links that a task follows by itself, in some tens of MB.
TASK_LINKS = 200_000


def gathered(df: DataFrame) -> DataFrame:
    """Write a frame once, and read it back in no more tasks than its number of rows calls for.

    Links are few beside the texts they come from. Left in as many partitions as those, each
    shuffle of a handful of links would write hundreds of files.
    """
    df = materialize(df)
    return df.coalesce(1 + df.count() // TASK_ROWS)


def _stars(edges: DataFrame, larger: bool, tasks: int) -> DataFrame:
    """Tie the neighbours of each node to the smallest one among them and the node.

    With ``larger`` only the larger neighbours are tied, else the smaller ones and the
    node itself. The smallest is an aggregate joined back, so a node with any number of
    links is never in one task as a group.
    """
    if larger:
        edges = edges.union(edges.select("b", "a")).toDF("a", "b")
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).coalesce(tasks)
    smallest = smallest.select("a", F.least("a", "m").alias("m"))
    tied = edges.join(smallest, "a").coalesce(tasks)
    out = tied.where("b > a").select("b", "m") if larger else \
        tied.select("b", "m").union(smallest.select("a", "m"))
    return out.toDF("a", "b").where("a <> b").coalesce(tasks).distinct().coalesce(tasks)


def _smallest_reachable(links: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Each node of the links but the smallest of its component, with that one."""
    ends = pa.concat_arrays([batch.column(side) for side in (0, 1) for batch in links])
    nodes = ends.unique()
    nodes = nodes.take(pc.sort_indices(nodes))
    a, b = pc.index_in(ends, nodes).to_numpy().reshape(2, -1)
    smallest = np.arange(len(nodes))
    while not np.array_equal(x := smallest[a], y := smallest[b]):
        np.minimum.at(smallest, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(further := smallest[smallest], smallest):
            smallest = further
    tied = np.flatnonzero(smallest != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([nodes.take(pa.array(tied)), nodes.take(pa.array(smallest[tied]))], ["a", "b"])


def _tied_in_parts(edges: DataFrame) -> DataFrame:
    """Replace the links by fewer that connect the same nodes, looking at ``TASK_LINKS`` at a time."""
    ship_code(edges.sparkSession)
    most = TASK_LINKS

    def tie(batches):
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= most:
                yield _smallest_reachable(held)
                held = []
        if held:
            yield _smallest_reachable(held)

    return edges.mapInArrow(tie, edges.schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of the links ``a``, ``b``.

    Returns ``node`` and ``component`` for all nodes that have a link to another one.
    Repeated links and links of a node to itself do not matter.
    """
    edges = materialize(edges.toDF("a", "b").where("a <> b"))
    links = edges.count()
    parts = 1 + links // TASK_LINKS
    edges = materialize(_tied_in_parts(edges.coalesce(parts)))
    # Links that fit one part are done. For others, every step has at most twice the links.
    tasks, before = 1 + 2 * links // TASK_ROWS, None
    while parts > 1:
        edges = materialize(_stars(_stars(edges, True, tasks), False, tasks))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
