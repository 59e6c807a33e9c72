"""Approximate nearest neighbour search by cosine similarity, using a random-projection forest.

The splitting hyperplanes are fitted on a bounded sample, and every vector is then assigned to one
leaf per tree. A query traverses all trees with a single priority queue, nearest branch first, and
is routed only to the leaves it probes. Within a leaf, matrix multiplication ranks the vectors for
all of that leaf's queries.

The number of probes needed depends on the data: a few leaves for clustered vectors, and most leaves
for unstructured ones. It is therefore calibrated on a sample of the queries.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from itertools import islice, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.llm.batches import (
    MAX_TASKS,
    Columns,
    map_partitions,
    add_package_to_worker_path,
)
from estate_analytics.operators.joins import skew_join, broadcast_if_few_rows
from estate_analytics.sources.scratch import checkpointed

LEAF_KEY = ["dimension", "leaf"]
MATCH_SCHEMA = "query_id long, vec_id long, score double"
MIN_LEAVES = 16
SAMPLED_PER_LEAF = 4
# Leaves with more vectors than this, such as those full of duplicates, are split across tasks.
PART_ROWS = 4096
PARTS_PER_TASK = 8
QUERIES_PER_MATMUL = 512
# Matmul rounding error is far below this, so a shortlist within this tolerance includes all ties.
MATMUL_TOLERANCE = 1e-9


class Forest(NamedTuple):
    """Complete binary trees with the root at 1 and node ``n``'s children at ``2n`` and ``2n + 1``.

    Each internal node projects its sample vectors onto the line through two of them and splits at
    the median. Leaves are numbered consecutively across all trees.
    """

    directions: np.ndarray
    medians: np.ndarray

    @classmethod
    def grow(cls, unit_vectors: np.ndarray, trees: int, leaves: int, seed: int) -> Self:
        """Fit trees to a sample of unit vectors. ``leaves`` per tree must be a power of two."""
        rng = np.random.default_rng(seed)
        directions = np.zeros((trees, leaves, unit_vectors.shape[1]))
        medians = np.zeros((trees, leaves))
        for tree in range(trees):
            node_samples = {1: unit_vectors}
            for node in range(1, leaves):
                sample = node_samples.pop(node)
                if len(sample) > 1:
                    direction = np.subtract(*rng.choice(sample, 2, replace=False))
                    directions[tree, node] = direction / (
                        np.linalg.norm(direction) or 1
                    )
                    projections = sample @ directions[tree, node]
                    medians[tree, node], sample = (
                        np.median(projections),
                        sample[projections.argsort()],
                    )
                node_samples[2 * node], node_samples[2 * node + 1] = np.array_split(
                    sample, 2
                )
        return cls(directions, medians)

    def leaves_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree."""
        trees, leaves = self.medians.shape
        nodes = np.ones((trees, len(unit_vectors)), np.int64)
        for tree in range(trees):
            for _ in range(leaves.bit_length() - 1):
                projections = np.einsum(
                    "ij,ij->i", self.directions[tree, nodes[tree]], unit_vectors
                )
                nodes[tree] = 2 * nodes[tree] + (
                    projections > self.medians[tree, nodes[tree]]
                )
        return nodes.T + leaves * np.arange(-1, trees - 1)

    def walk(self, unit_vector: np.ndarray) -> Iterator[int]:
        """Yield all leaves in probe order.

        The vector's own leaves come first, then the rest by its total distance to the hyperplanes
        crossed to reach them.
        """
        trees, leaves = self.medians.shape
        queue = [(0.0, False, tree, 1) for tree in range(trees)]
        while queue:
            distance, _, tree, node = heapq.heappop(queue)
            while node < leaves:
                projection = np.einsum(
                    "ij,ij->i", self.directions[tree, [node]], unit_vector[None]
                )[0]
                margin = projection - self.medians[tree, node]
                node = 2 * node + int(margin > 0)
                heapq.heappush(queue, (distance + abs(margin), True, tree, node ^ 1))
            yield node + leaves * (tree - 1)


class ForestIndex(NamedTuple):
    """One forest per embedding dimension, and the indexed vectors with their ``leaves``."""

    forests: Broadcast
    vectors: DataFrame


def build_index(
    embeddings: DataFrame,
    *,
    trees: int = 3,
    leaf_rows: int = 1024,
    sample_rows: int = 32_768,
    seed: int = 0,
) -> ForestIndex:
    """Index each ``vec_id`` and ``embedding``, fitting the trees on at most ``sample_rows`` rows.

    Rows with a null id are skipped, as are vectors that are null, all zero, or contain a null or
    non-finite component. Vectors whose dimension is missing from the sample share a single leaf.
    Leaves exceed ``leaf_rows`` when the sample is too small to split them further.
    """
    vectors = _usable(embeddings)
    row_count = max(embeddings.count(), 1)
    fraction = min(sample_rows / row_count, 1.0)
    forests = {}
    for dimension, rows in _group_by_dimension(
        vectors.sample(fraction, seed).limit(sample_rows).toArrow()
    ):
        target_leaves = max(len(rows) / fraction / leaf_rows, MIN_LEAVES)
        depth = max(
            round(math.log2(min(target_leaves, len(rows) / SAMPLED_PER_LEAF))), 0
        )
        forests[dimension] = Forest.grow(
            _to_unit_vectors(rows), trees if depth else 1, 2**depth, seed
        )
    add_package_to_worker_path()
    broadcast_forests = embeddings.sparkSession.sparkContext.broadcast(forests)
    return ForestIndex(
        broadcast_forests,
        checkpointed(_with_leaves(vectors, broadcast_forests, probes=None)),
    )


def nearest_neighbours(
    index: ForestIndex, queries: DataFrame, *, k: int = 5, probes: int | None = None
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the cosine similarity of the original vectors in double precision, with ties broken
    by the smaller id. A query is compared only with vectors of the same dimension and never matches
    its own id. An id with several vectors appears once, with its best score. Queries that would be
    invalid for indexing return no rows.

    Each query searches ``probes`` leaves, which defaults to the estimate from
    ``probes_for_recall``. Queries with fewer than ``k`` results fall back to searching all leaves.
    """
    probes = probes or probes_for_recall(index, queries, k=k)
    valid_queries = _usable(queries)
    members = index.vectors.withColumn("leaves", F.explode("leaves"))
    members = members.withColumnRenamed("leaves", "leaf")
    num_parts = F.ceil(F.count("*") / PART_ROWS).alias("parts")
    leaves = broadcast_if_few_rows(members.groupBy(*LEAF_KEY).agg(num_parts))

    def search(query_vectors: DataFrame, max_probes: int) -> DataFrame:
        routed_queries = _with_leaves(query_vectors, index.forests, max_probes)
        return _keep_top_k(_rank_in_leaves(members, routed_queries, leaves, k), k)

    matches = checkpointed(search(valid_queries, probes))
    complete_ids = matches.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id")
    )
    incomplete_queries = checkpointed(
        valid_queries.join(complete_ids, "vec_id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return matches
    complete_matches = matches.join(
        complete_ids.toDF("query_id"), "query_id", "left_semi"
    )
    return complete_matches.union(search(incomplete_queries, 2**62))


def probes_for_recall(
    index: ForestIndex,
    queries: DataFrame,
    *,
    k: int = 5,
    recall: float = 0.96,
    trials: int = 256,
) -> int:
    """Estimate the fewest probes that reach ``recall`` at ``k``, using ``trials`` sampled queries.

    Computing their exact neighbours takes one pass over the indexed vectors.
    """
    sample = _usable(queries).orderBy(F.xxhash64("vec_id")).limit(trials).toArrow()
    numbered = sample.set_column(0, "vec_id", pa.array(np.arange(len(sample))))
    original_ids = sample["vec_id"].to_numpy()
    by_dimension = dict(_group_by_dimension(numbered))

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for dimension, rows in _group_by_dimension(batch):
                if query_batch := by_dimension.get(dimension):
                    for trial, indices, scores in _exact_top_k(
                        rows, query_batch, k, original_ids
                    ):
                        leaves = rows["leaves"].take(indices)
                        yield _build_match_columns(trial, rows, indices, scores) | {
                            "leaves": leaves
                        }

    matches = map_partitions(
        index.vectors, rank_partition, f"{MATCH_SCHEMA}, leaves array<long>", None
    )
    ground_truth = (
        matches.withColumn("rank", _rank_by_score()).where(F.col("rank") <= k).collect()
    )
    probes_needed = [1]
    for dimension, query_batch in by_dimension.items():
        forest = _get_forest(index.forests.value, dimension)
        for trial, unit_vector in zip(
            query_batch["vec_id"].to_pylist(), _to_unit_vectors(query_batch)
        ):
            missing = [set(row.leaves) for row in ground_truth if row.query_id == trial]
            for num_probes, leaf in enumerate(forest.walk(unit_vector), start=1):
                probes_needed += [num_probes for leaves in missing if leaf in leaves]
                if not (
                    missing := [leaves for leaves in missing if leaf not in leaves]
                ):
                    break
    return int(np.quantile(probes_needed, recall, method="higher"))


def _usable(embeddings: DataFrame) -> DataFrame:
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return embeddings.where(is_valid).select(
        F.col("vec_id").cast("long"),
        vector.alias("embedding"),
        F.size(vector).alias("dimension"),
    )


def _with_leaves(
    vectors: DataFrame, forests: Broadcast, probes: int | None
) -> DataFrame:
    """Add ``leaves``: each vector's first ``probes`` leaves, or its own leaf per tree if None."""

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for dimension, rows in _group_by_dimension(batch):
                forest, unit_vectors = _get_forest(
                    forests.value, dimension
                ), _to_unit_vectors(rows)
                if probes is None:
                    leaves = list(forest.leaves_of(unit_vectors))
                else:
                    leaves = [
                        list(islice(forest.walk(vector), probes))
                        for vector in unit_vectors
                    ]
                yield dict(zip(rows.column_names, rows.columns)) | {"leaves": leaves}

    schema = f"{vectors.schema.toNullable().toDDL()}, leaves array<long>"
    return map_partitions(vectors, assign_leaves, schema, None)


def _rank_in_leaves(
    members: DataFrame, routed_queries: DataFrame, leaves: DataFrame, k: int
) -> DataFrame:
    """Return each query's top ``k`` matches in each part of its leaves.

    A task buffers one part at a time and streams that part's queries against it.
    """
    query_leaves = routed_queries.withColumn(
        "leaves", F.explode("leaves")
    ).withColumnRenamed("leaves", "leaf")
    index_rows = skew_join(
        members, leaves, LEAF_KEY, "inner", spread_by=["vec_id"]
    ).withColumns({"part": F.pmod(F.xxhash64("vec_id"), "parts"), "asks": F.lit(False)})
    query_rows = skew_join(
        query_leaves, leaves, LEAF_KEY, "inner", spread_by=["vec_id"]
    ).withColumns(
        {
            "part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)),
            "asks": F.lit(True),
        }
    )
    sort_cols = [*LEAF_KEY, "part", "asks"]

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_key, buffer = None, []
        for batch in batches:
            keys = np.stack(
                [np.asarray(batch[name], np.int64) for name in sort_cols], axis=1
            )
            group_starts = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
            for start, stop in pairwise([0, *group_starts, len(batch)]):
                *part_key, is_query = keys[start]
                if part_key != current_key:
                    current_key, buffer = part_key, []
                if not is_query:
                    buffer = [pa.concat_batches([*buffer, batch[start:stop]])]
                elif buffer:
                    query_ids, indices, scores = zip(
                        *_exact_top_k(buffer[0], batch[start:stop], k)
                    )
                    query_ids = np.repeat(query_ids, [len(top_k) for top_k in indices])
                    yield _build_match_columns(
                        query_ids,
                        buffer[0],
                        np.concatenate(indices),
                        np.concatenate(scores),
                    )

    num_partitions = min(
        (leaves.agg(F.sum("parts")).first()[0] or 0) // PARTS_PER_TASK + 1, MAX_TASKS
    )
    sorted_rows = (
        index_rows.union(query_rows)
        .repartition(num_partitions, *sort_cols[:-1])
        .sortWithinPartitions(*sort_cols)
    )
    return map_partitions(sorted_rows, rank_partition, MATCH_SCHEMA, None)


def _exact_top_k(
    rows: pa.RecordBatch,
    queries: pa.RecordBatch,
    k: int,
    original_ids: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query's id with the row indices and exact cosines of its top ``k`` distinct ids.

    Self-matches are excluded. If the queries were renumbered, ``original_ids`` maps their new ids
    back to the ids to exclude.
    """
    ids, (vectors, norms) = rows["vec_id"].to_numpy(), _to_scaled_matrix(rows)
    shortlist_size = min(k + 1 + len(ids) - len(np.unique(ids)), len(ids))
    for start in range(0, len(queries), QUERIES_PER_MATMUL):
        block = queries[start : start + QUERIES_PER_MATMUL]
        query_vectors, query_norms = _to_scaled_matrix(block)
        cosines = query_vectors @ vectors.T / np.outer(query_norms, norms)
        thresholds = (
            np.partition(cosines, -shortlist_size, axis=1)[:, -shortlist_size]
            - MATMUL_TOLERANCE
        )
        for i, query_id in enumerate(block["vec_id"].to_pylist()):
            excluded_id = query_id if original_ids is None else original_ids[query_id]
            shortlist = np.flatnonzero(
                (cosines[i] >= thresholds[i]) & (ids != excluded_id)
            )
            scores = np.einsum("ij,j->i", vectors[shortlist], query_vectors[i]) / (
                norms[shortlist] * query_norms[i]
            )
            order = np.lexsort((ids[shortlist], -scores))
            top_k = order[
                np.sort(np.unique(ids[shortlist[order]], return_index=True)[1])[:k]
            ]
            yield query_id, shortlist[top_k], scores[top_k]


def _build_match_columns(
    query_ids: np.ndarray | int,
    rows: pa.RecordBatch,
    indices: np.ndarray,
    scores: np.ndarray,
) -> Columns:
    query_id_column = np.full(len(indices), query_ids)
    return {
        "query_id": query_id_column,
        "vec_id": rows["vec_id"].take(indices),
        "score": scores,
    }


def _rank_by_score() -> Column:
    return F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = deduplicated.select(
        "query_id", _rank_by_score().alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def _get_forest(forests: Mapping[int, Forest], dimension: int) -> Forest:
    return forests.get(dimension) or Forest(
        np.zeros((1, 1, dimension)), np.zeros((1, 1))
    )


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for dimension in pc.unique(rows["dimension"]).to_pylist():
        group = pa.table(rows.filter(pc.equal(rows["dimension"], dimension)))
        yield dimension, pa.concat_batches(group.to_batches())


def _to_scaled_matrix(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors, scaled by powers of two to avoid overflow in squaring, and their norms."""
    vectors = (
        rows["embedding"].flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
    )
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return vectors, np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _to_unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    vectors, norms = _to_scaled_matrix(rows)
    return vectors / norms[:, None]
