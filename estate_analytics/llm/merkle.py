"""Build a Merkle manifest of a dataset and generate inclusion proofs for its documents.

Each document is a leaf. The leaves of each source are sorted by id and hashed in groups of sixteen,
level by level, into a subroot; the subroots are hashed into the root in the same way. A leaf's
``address`` is its source's rank in hexadecimal, followed by its own rank within that source. Each
digit is a child index on the path from the root.

The tree is content-addressed: each node record maps a digest to its children. Proofs are built by
traversing these records from the root, so no other documents need to be read. Digests are SHA-256
in lowercase hexadecimal, and parent nodes hash those strings rather than the raw bytes.
"""

import json
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import is_true
from estate_analytics.operators.joins import skew_join, broadcast_if_small
from estate_analytics.operators.ordering import number_rows
from estate_analytics.sources import files
from estate_analytics.sources.scratch import ScratchDir, checkpointed

DEFAULT_LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
LEAF_SCHEMA = "doc_id long, leaf string, address string"
NODE_SCHEMA = "digest string, children array<string>, depth int"
# For each level, the concatenated sibling digests before and after the node on the path.
PROOF_SEGMENTS_TYPE = "array<struct<before: string, after: string>>"


class Manifest(NamedTuple):
    """A stored manifest, with subroots at ``source_depth`` and the deepest leaves at ``depth``."""

    root: str | None
    source_depth: int
    depth: int
    fields: Sequence[str]
    leaves: DataFrame
    nodes: DataFrame


def leaf_digest(fields: Sequence[str] = DEFAULT_LEAF_FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<value>``, or ``-`` if it is null."""

    def encode_field(name: str) -> Column:
        value = F.col(name).cast("string")
        length_prefixed = F.concat(
            F.octet_length(value).cast("string"), F.lit(":"), value
        )
        return F.coalesce(length_prefixed, F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def write_manifest(
    documents: DataFrame, path: str, fields: Sequence[str] = DEFAULT_LEAF_FIELDS
) -> Manifest:
    """Write a manifest to a new directory. Documents must have a ``doc_id`` and a ``source``.

    Null sources and ids sort first, and null fields hash differently from empty ones. Every row
    becomes a leaf, including duplicates; rows with the same id are ordered by digest. Texts are
    hashed in full, and columns outside ``fields`` are ignored. A single leaf is its own subroot or
    root, and empty input gives a null root. The write is complete once ``manifest.json`` exists.
    """
    spark = documents.sparkSession
    with ScratchDir(spark) as scratch:
        addressed_leaves, source_depth = _with_addresses(documents, fields, scratch)
        addressed_leaves.write.parquet(f"{path}/leaves")
        leaves = spark.read.schema(LEAF_SCHEMA).parquet(f"{path}/leaves")
        depth = leaves.agg(F.max(F.length("address"))).first()[0] or 0

        def get_leaves_at(level: int) -> DataFrame:
            level_leaves = leaves.where(F.length("address") == level)
            return level_leaves.select("address", F.col("leaf").alias("digest"))

        level_nodes, records = get_leaves_at(depth), spark.createDataFrame(
            [], NODE_SCHEMA
        ).limit(0)
        for level in reversed(range(depth)):
            parents = scratch.keep(_build_parent_nodes(level_nodes, level))
            records = records.union(parents.select("digest", "children", F.lit(level)))
            level_nodes = get_leaves_at(level).union(
                parents.select("address", "digest")
            )
        records.distinct().write.partitionBy("depth").parquet(f"{path}/nodes")
        root = level_nodes.agg(F.max("digest")).first()[0]
    metadata = {
        "root": root,
        "source_depth": source_depth,
        "depth": depth,
        "fields": list(fields),
    }
    files.create_text(spark, f"{path}/manifest.json", json.dumps(metadata))
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a manifest from a directory fully written by ``write_manifest``."""
    return Manifest(
        **json.loads(files.read_text(spark, f"{path}/manifest.json")),
        leaves=spark.read.schema(LEAF_SCHEMA).parquet(f"{path}/leaves"),
        nodes=spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes"),
    )


def with_proofs(requests: DataFrame, manifest: Manifest) -> DataFrame:
    """Add the ``leaf``, ``subroot``, ``root`` and ``proof`` for each request's leaf ``address``.

    A proof has one segment per level, ordered from leaf to root. All added columns except ``root``
    are null if the address is null or not in the tree.

    Shared address prefixes are deduplicated during traversal, so the root is not a hot key.
    Individual requests are joined only in the last step, so complete proofs are never shuffled.
    """
    root = F.lit(manifest.root).cast("string")
    if manifest.depth == 0:
        resolved = requests.withColumn(
            "_path", F.when(F.col("address") == "", _root_path(manifest))
        )
    else:
        with ScratchDir(requests.sparkSession) as scratch:
            parents = scratch.keep(
                requests.select(_parent_address().alias("address")).distinct()
            )
            ancestors = checkpointed(_traverse_to_addresses(parents, manifest, scratch))
        resolved = _extend_paths(requests, ancestors, manifest)
    path = F.col("_path")
    proof_columns = {
        "leaf": path["digest"],
        "subroot": path["subroot"],
        "root": root,
        "proof": F.reverse(path["segments"]),
    }
    return resolved.withColumns(proof_columns).drop("_path")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, segment: F.sha2(
            F.concat(segment.before, digest, segment.after), 256
        ),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and left to right."""
    siblings = F.transform(
        proof, lambda segment: F.concat(segment.before, segment.after)
    )
    return F.sha2(F.array_join(siblings, ""), 256)


def verify_documents(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row by recomputing the manifest's root from the row's digest and its id's proof.

    Returns the ``doc_id``; its ``address``, ``leaf``, ``subroot``, ``root`` and ``proof`` from the
    manifest; the recomputed ``folded_root``; and ``verified``, which is true if the roots match.
    Rows with an unknown id have no proof and fail verification. If several leaves share an id
    (including null), the first with a matching digest is used, falling back to the first with that
    id. Duplicate rows are verified individually.
    """
    digests = checkpointed(
        documents.select(
            F.col("doc_id").cast("long"), leaf_digest(manifest.fields).alias("leaf")
        )
    )
    joined = digests
    for key in ("leaf", "doc_id"):
        first_addresses = manifest.leaves.groupBy(key).agg(
            F.min("address").alias(f"by_{key}")
        )
        joined = skew_join(
            joined, first_addresses, [key], nulls_match=True, sample_from=digests
        )
    address = F.coalesce("by_leaf", "by_doc_id").alias("address")
    requests = checkpointed(
        joined.select("doc_id", address, F.col("leaf").alias("claim"))
    )
    proofs = with_proofs(requests, manifest).withColumn(
        "folded_root", compute_root_from_proof(F.col("claim"), F.col("proof"))
    )
    is_verified = is_true(F.col("folded_root") == F.col("root"))
    return proofs.drop("claim").withColumn("verified", is_verified)


def _with_addresses(
    documents: DataFrame, fields: Sequence[str], scratch: ScratchDir
) -> tuple[DataFrame, int]:
    """Return the leaves with their addresses, and the number of digits that identify the source.

    A single range sort ranks the leaves of all sources, so a large source spans many tasks.
    """
    leaves = scratch.keep(
        documents.select(
            F.col("source").cast("string"),
            F.col("doc_id").cast("long"),
            leaf_digest(fields).alias("leaf"),
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    numbered = number_rows(leaves, leaves.columns, "place")
    sizes = numbered.groupBy("source").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    sources = scratch.keep(number_rows(sizes, ["source"], "source_rank", after=-1))
    num_sources = sources.count()
    source_depth = len(f"{num_sources - 1:x}") if num_sources > 1 else 0
    sources = broadcast_if_small(sources, bounded_by=sources)
    ranked = skew_join(
        numbered, sources, ["source"], nulls_match=True, spread_by=["place"]
    )
    height = F.when(F.col("size") > 1, F.length(F.hex(F.col("size") - 1))).otherwise(0)
    address = F.concat(
        F.lpad(F.hex("source_rank"), source_depth, "0"),
        F.lpad(F.hex(F.col("place") - F.col("first")), height, "0"),
    )
    return ranked.select("doc_id", "leaf", address.alias("address")), source_depth


def _build_parent_nodes(nodes: DataFrame, depth: int) -> DataFrame:
    sorted_digests = F.sort_array(F.collect_list(F.struct("address", "digest")))[
        "digest"
    ]
    parents = nodes.groupBy(F.substring("address", 1, depth).alias("parent")).agg(
        sorted_digests.alias("children")
    )
    digest = F.sha2(F.array_join("children", ""), 256).alias("digest")
    return parents.select(F.col("parent").alias("address"), digest, "children")


def _parent_address() -> Column:
    return F.left("address", F.length("address") - 1)


def _path_struct(digest: Column, subroot: Column, segments: Column) -> Column:
    return F.struct(
        digest.alias("digest"), subroot.alias("subroot"), segments.alias("segments")
    )


def _root_path(manifest: Manifest) -> Column:
    root = F.lit(manifest.root).cast("string")
    return _path_struct(root, root, F.array().cast(PROOF_SEGMENTS_TYPE))


def _traverse_to_addresses(
    targets: DataFrame, manifest: Manifest, scratch: ScratchDir
) -> DataFrame:
    """Return each ``_node`` from the root to the target addresses, with its path and children."""
    seed_row = targets.sparkSession.range(0, 1, numPartitions=1)
    frontier = seed_row.select(
        F.lit("").alias("address"), _root_path(manifest).alias("_path")
    )
    levels = []
    for depth in range(manifest.depth):
        if levels:
            remaining = targets.where(F.length("address") >= depth)
            prefixes = remaining.select(
                F.substring("address", 1, depth).alias("address")
            ).distinct()
            frontier = _extend_paths(prefixes, levels[-1], manifest)
        records = manifest.nodes.where(F.col("depth") == depth).drop("depth")
        paths = scratch.keep(frontier.select("address", "_path.*"))
        expanded = skew_join(paths, records, ["digest"], "inner", spread_by=["address"])
        node = F.struct("subroot", "segments", "children").alias("_node")
        levels.append(
            scratch.keep(expanded.select(F.col("address").alias("_parent"), node))
        )
    return reduce(DataFrame.union, levels)


def _extend_paths(
    requests: DataFrame, parents: DataFrame, manifest: Manifest
) -> DataFrame:
    """Add each address's ``_path`` by appending its sibling digests to its parent's path."""
    node = F.col("_node")
    child_index = F.conv(F.substring("address", -1, 1), FAN_OUT, 10).cast("int")
    child = F.get(node["children"], child_index)
    siblings = F.struct(
        F.array_join(F.slice(node["children"], 1, child_index), "").alias("before"),
        F.array_join(F.slice(node["children"], child_index + 2, FAN_OUT), "").alias(
            "after"
        ),
    )
    subroot = F.when(F.length("address") == manifest.source_depth, child).otherwise(
        node["subroot"]
    )
    path = _path_struct(child, subroot, F.array_append(node["segments"], siblings))
    joined = skew_join(
        requests.withColumn("_parent", _parent_address()), parents, ["_parent"]
    )
    return joined.withColumn("_path", F.when(child.isNotNull(), path)).drop(
        "_parent", "_node"
    )
