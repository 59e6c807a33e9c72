"""Distributed connected components using large-star/small-star (Kiveris et al., 2014).

Between iterations, each task merges the components within its own partition. This preserves
connectivity and eliminates most iterations. The star steps use only min aggregations and joins, so
the neighbours of a high-degree node are never collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.batches import Columns, map_partitions
from estate_analytics.sources.scratch import ScratchDir

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Root nodes get no row of their own. The result is an edge list with the same components, and is
    only readable while ``scratch`` is open.
    """
    edges = edges.toDF("node", "root")
    while True:
        edges = scratch.keep(
            map_partitions(edges, _merge_local_components, "node long, root long", None)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(scratch.keep(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots and that no root has a root of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "id")
    )
    role_count = F.sum(1 - F.col("is_root")) + F.max("is_root")
    return (
        not endpoints.groupBy("id")
        .agg(role_count.alias("roles"))
        .where("roles > 1")
        .count()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(min_neighbours, "node").select(
        source.alias("node"), F.col("lowest").alias("root")
    )


def _merge_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += len(batch)
        if num_edges >= MAX_EDGES_IN_MEMORY:
            yield _edges_to_stars(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _edges_to_stars(np.hstack(buffer))


def _edges_to_stars(edges: np.ndarray) -> Columns:
    ids, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = ids != ids[roots]
    return {"node": ids[is_child], "root": ids[roots][is_child]}
