"""Cluster exact and near-duplicate texts using Order MinHash, verified by banded alignment.

A class is a connected component of near-duplicates, so only enough edges to connect it are needed:

1. Texts with the same words are deduplicated to one representative, and representatives with a
   common sketch share a bucket.
2. Buckets are split into tiles of bounded size. Each tile generates a spanning forest of its best
   candidate pairs, and pairs that pass alignment become edges. This connects most of any class,
   regardless of its size.
3. Members outside their bucket's largest class are then compared with the rest of the bucket, tile
   by tile, so no edge between two classes is missed. If there are many such members, those that
   share too few k-mers with other classes to match are pruned first.

Tiles prefilter pairs by comparing parity bitmaps, which never rejects a true near-duplicate. Only
the pairs that pass are emitted, and only their k-mers are shuffled.
"""

import itertools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.llm.batches import (
    Columns,
    map_batches,
    select_texts,
    sanitize_text,
)
from estate_analytics.llm.components import connected_components
from estate_analytics.llm.order_minhash import (
    LEVELS,
    OrderMinHash,
    fold_bitmap,
    parity_bitmap,
)
from estate_analytics.llm.words import split_words
from estate_analytics.operators.joins import skew_join, broadcast_if_few_rows
from estate_analytics.sources.scratch import ScratchDir, checkpointed

# Target total size of the bitmaps on each side of a tile.
TILE_BYTES = 2**18
# Initial limit on candidates per member in a tile. It grows while untested candidates remain.
PARTNERS_PER_TRY = 128

CandidatePair = tuple[int, int, bool]
# Returns the ``node`` and ``text`` of the representatives referenced by the given rows.
TextLookup = Callable[[DataFrame], DataFrame]


def near_duplicate_classes(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return one row per distinct ``doc_id`` and text, with its class's minimum id as ``class_id``.

    Case and whitespace are ignored, so null, empty and blank texts form one class. Null ids sort
    last. Each text is loaded in full by a single task, and other columns are ignored.
    """
    return _classes(documents, method).select(
        "doc_id", F.col("first.doc_id").alias("class_id")
    )


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep only the row with the smallest id in each class, unchanged.

    Duplicates are determined by text alone: unrelated texts with the same id are both kept, and
    identical texts with null ids are reduced to one row.
    """
    classes = _classes(documents, method)
    is_first = F.struct("doc_id", "version") == F.struct(
        "first.doc_id", "first.version"
    )
    is_repeated = F.col("rows") > 1

    def filter_documents(condition: Column, how: str) -> DataFrame:
        ids = broadcast_if_few_rows(
            classes.where(condition).select("doc_id", "version")
        ).alias("ids")
        same_id = F.col("own.doc_id").eqNullSafe(F.col("ids.doc_id"))
        return documents.alias("own").join(
            ids, same_id & (_text_hash() == F.col("ids.version")), how
        )

    row_number = F.row_number().over(
        Window.partitionBy("doc_id", _text_hash()).orderBy("doc_id")
    )
    duplicates = filter_documents(is_first & is_repeated, "left_semi").select(
        F.struct("*"), row_number
    )
    deduplicated = duplicates.toDF("row", "place").where("place = 1").select("row.*")
    return filter_documents(~is_first | is_repeated, "left_anti").union(deduplicated)


def _classes(documents: DataFrame, method: OrderMinHash) -> DataFrame:
    """Assign each ``doc_id`` and text hash (``version``) to a class.

    ``rows`` counts the input rows with that key, and ``first`` identifies the class's first member.
    """
    texts = select_texts(documents, _text_hash().alias("version"))
    with ScratchDir(documents.sparkSession) as scratch:
        sketches = scratch.keep(_compute_sketches(texts, method))
        sort_key = F.struct(
            F.isnull("doc_id").alias("is_nameless"), "doc_id", "version"
        )
        representative = F.min(F.struct(sort_key.alias("first"), "buckets")).alias(
            "original"
        )
        node = F.monotonically_increasing_id().alias("node")
        unique_docs = sketches.groupBy("fingerprint").agg(representative)
        unique_docs = scratch.keep(
            unique_docs.select(node, "fingerprint", "original.*")
        )

        def lookup_texts(nodes: DataFrame) -> DataFrame:
            requested = unique_docs.join(nodes, "node", "left_semi")
            requested = broadcast_if_few_rows(
                requested.select("first.doc_id", "first.version", "node")
            )
            matched = skew_join(
                texts, requested, ["doc_id", "version"], "inner", nulls_match=True
            )
            return matched.select("node", "text").dropDuplicates(["node"])

        roots = _cluster_near_duplicates(
            scratch.keep(_find_shared_buckets(unique_docs)),
            lookup_texts,
            method,
            scratch,
        )
        labeled = scratch.keep(_with_class_id(unique_docs.drop("buckets"), roots))
        first_per_class = labeled.groupBy("class_id").agg(F.min("first").alias("first"))
        classes = skew_join(
            labeled.drop("first"), first_per_class, ["class_id"], spread_by=["node"]
        )
        all_docs = skew_join(
            sketches.drop("buckets"), classes, ["fingerprint"], spread_by=["doc_id"]
        )
        return checkpointed(all_docs.select("doc_id", "version", "rows", "first"))


def _text_hash() -> Column:
    return F.xxhash64(sanitize_text())


def _word_hashes(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(pc.utf8_lower(texts))
    return np.split(words.hashes(), words.offsets[1:-1])


def _compute_sketches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Compute each document's buckets and a 128-bit fingerprint of its words."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        documents = _word_hashes(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "version": batch["version"],
            "fingerprint": [xxhash.xxh3_128_digest(words) for words in documents],
            "buckets": [method.buckets(method.kmers(words)) for words in documents],
        }

    schema = "doc_id long, version long, fingerprint binary, buckets array<long>"
    sketch = F.min(F.struct("fingerprint", "buckets")).alias("own")
    row_count = F.count("*").alias("rows")
    documents = (
        map_batches(texts, sketch_batch, schema)
        .groupBy("doc_id", "version")
        .agg(sketch, row_count)
    )
    return documents.select("doc_id", "version", "rows", "own.*")


def _find_shared_buckets(unique_docs: DataFrame) -> DataFrame:
    """Return the ``node``, ``bucket`` and bucket ``size`` for buckets with multiple members.

    A small group of duplicates shares many buckets, so single-block buckets with identical members
    are deduplicated.
    """
    entries = unique_docs.select("node", F.explode("buckets").alias("bucket"))
    members_hash = F.bit_xor(F.xxhash64("node")).alias("roster")
    shared = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"), members_hash)
        .where("size > 1")
    )
    dedup_key = F.when(_num_blocks("size") == 1, F.col("roster")).otherwise(
        F.col("bucket")
    )
    unique_buckets = shared.groupBy("size", dedup_key).agg(
        F.min("bucket").alias("bucket")
    )
    return skew_join(
        entries,
        checkpointed(unique_buckets.select("bucket", "size")),
        ["bucket"],
        "inner",
    )


def _compute_kmer_profiles(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Compute each document's k-mer count, parity bitmap and 32-bit k-mer hashes for alignment."""

    def profile_batch(batch: pa.RecordBatch) -> Columns:
        documents = [method.kmers(words) for words in _word_hashes(batch["text"])]
        return {
            "node": batch["node"],
            "length": [len(kmers) for kmers in documents],
            "bitmap": [parity_bitmap(kmers) for kmers in documents],
            "kmers": [(kmers >> 32).astype(np.uint32).tobytes() for kmers in documents],
        }

    schema = "node long, length long, bitmap binary, kmers binary"
    return map_batches(texts, profile_batch, schema)


def _cluster_near_duplicates(
    members: DataFrame,
    lookup_texts: TextLookup,
    method: OrderMinHash,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the connected components of all near-duplicate pairs that share a bucket."""
    profiles = scratch.keep(_compute_kmer_profiles(lookup_texts(members), method))
    pairs = scratch.keep(
        _generate_candidate_pairs(
            _assign_tiles(members), profiles, method, _Tile.spanning_forest
        )
    )
    roots = connected_components(
        scratch.keep(_verify_candidate_pairs(pairs, profiles, method)), scratch
    )
    labeled = scratch.keep(_with_class_id(members, roots))
    labeled = _prune_isolated_members(labeled, lookup_texts, method, scratch)
    for attempt in itertools.count(1):
        select_pairs = partial(_Tile.bridges, partners=PARTNERS_PER_TRY**attempt)
        pairs = scratch.keep(
            _generate_candidate_pairs(
                _outsider_tiles(labeled), profiles, method, select_pairs
            )
        )
        edges = scratch.keep(_verify_candidate_pairs(pairs, profiles, method))
        if edges.count():
            roots = connected_components(roots.union(edges), scratch)
        if not pairs.where("has_more").count():
            return roots
        labeled = scratch.keep(_with_class_id(labeled.drop("class_id"), roots))


def _prune_isolated_members(
    members: DataFrame,
    lookup_texts: TextLookup,
    method: OrderMinHash,
    scratch: ScratchDir,
) -> DataFrame:
    """Drop members of large buckets that cannot match any member of another class.

    A near-duplicate contains at least a ``similarity`` fraction of a text's k-mers. A text
    therefore cannot match if more than ``1 - similarity`` of its k-mers are exclusive to its class,
    as with pages that share only a template. Counting these takes one pass over the k-mers, whereas
    tiles would compare every pair.
    """
    large_buckets = scratch.keep(
        _find_multi_class_buckets(members).where(_num_blocks("outsiders") > 1)
    )
    if large_buckets.isEmpty():
        return members
    annotated = skew_join(
        members,
        large_buckets.select("bucket", "outsiders"),
        ["bucket"],
        spread_by=["node"],
    )
    candidates = scratch.keep(
        annotated.dropna(subset="outsiders").select("node", "class_id").distinct()
    )

    def extract_kmers(batch: pa.RecordBatch) -> Columns:
        kmers = [
            method.kmers(words).view(np.int64) for words in _word_hashes(batch["text"])
        ]
        return {"node": batch["node"], "class_id": batch["class_id"], "kmers": kmers}

    schema = "node long, class_id long, kmers array<long>"
    kmer_arrays = scratch.keep(
        map_batches(
            lookup_texts(candidates).join(candidates, "node"), extract_kmers, schema
        )
    )
    length = F.size("kmers").alias("length")
    kmer = F.explode("kmers").alias("kmer")
    kmers = kmer_arrays.select("node", "class_id", length, kmer)
    kmer_flags = kmers.groupBy("kmer").agg(
        (F.min("class_id") == F.max("class_id")).alias("is_own")
    )
    exclusive_kmers = skew_join(
        kmers, kmer_flags.where("is_own"), ["kmer"], "inner", spread_by=["node"]
    )
    is_isolated = F.col("count") > F.ceil((1 - method.similarity) * F.col("length"))
    isolated = (
        exclusive_kmers.groupBy("node", "length")
        .count()
        .where(is_isolated)
        .select("node", "length")
    )
    flagged = annotated.join(isolated, "node", "left")
    return scratch.keep(
        flagged.where("outsiders IS NULL OR length IS NULL")[members.columns]
    )


def _with_class_id(documents: DataFrame, roots: DataFrame) -> DataFrame:
    joined = documents.join(roots.toDF("node", "class_id"), "node", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "node"))


def _num_blocks(members: str) -> Column:
    """Return the number of blocks to split a bucket into, given its member count column."""
    bitmap_bytes = 8 * F.pow(2, F.pmod("bucket", F.lit(LEVELS)))
    return F.least(F.ceil(F.col(members) * bitmap_bytes / TILE_BYTES), F.col(members))


def _assign_block(members: str) -> Column:
    """Hash each member to a block.

    The hash includes the bucket, so each bucket splits a large group differently and its spanning
    forests connect the blocks of other buckets.
    """
    return F.pmod(F.xxhash64("node", "bucket"), _num_blocks(members))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one tile of its bucket, as a singleton class."""
    tile_columns = {
        "row": _assign_block("size"),
        "column": F.lit(0),
        "asks": F.lit(True),
    }
    return members.withColumns(tile_columns | {"class_id": F.col("node")})


def _find_multi_class_buckets(members: DataFrame) -> DataFrame:
    """Return multi-class buckets with their ``largest`` class and the count of ``outsiders``."""
    largest = F.max(F.struct("count", "class_id"))
    class_sizes = members.groupBy("bucket", "class_id").count()
    bucket_stats = class_sizes.groupBy("bucket").agg(
        largest["class_id"].alias("largest"),
        (F.sum("count") - largest["count"]).alias("outsiders"),
    )
    return bucket_stats.where("outsiders > 0")


def _outsider_tiles(members: DataFrame) -> DataFrame:
    """Tile each bucket, with members outside its largest class as rows and all as columns."""
    members = skew_join(
        members, checkpointed(_find_multi_class_buckets(members)), ["bucket"], "inner"
    )

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), _num_blocks(count_col) - 1))

    queries = members.where(F.col("class_id") != F.col("largest")).withColumns(
        {
            "row": _assign_block("outsiders"),
            "column": explode_blocks("size"),
            "asks": F.lit(True),
        }
    )
    targets = members.withColumns(
        {
            "row": explode_blocks("outsiders"),
            "column": _assign_block("size"),
            "asks": F.lit(False),
        }
    )
    return queries.unionByName(targets)


class _Tile:
    """A subset of a bucket's members, with their bitmaps folded to the bucket's level."""

    def __init__(self, bucket: int, members: list[dict], method: OrderMinHash):
        self._method = method
        self._ids, self._classes, self._lengths, self._asks = (
            np.array([member[name] for member in members])
            for name in ("node", "class_id", "length", "asks")
        )
        self._bitmaps = np.array(
            [fold_bitmap(member["bitmap"], bucket % LEVELS) for member in members]
        )

    def spanning_forest(self) -> Iterator[CandidatePair]:
        """Yield a maximum-slack spanning forest of the candidate pairs, using Prim's algorithm."""
        current = 0
        unvisited = np.arange(1, len(self._ids))
        best_slack = np.full(len(self._ids), -1)
        partners = np.zeros(len(self._ids), np.int64)
        while len(unvisited):
            slack = self._slack(current, unvisited)
            partners[unvisited[slack > best_slack[unvisited]]] = current
            best_slack[unvisited] = np.maximum(best_slack[unvisited], slack)
            current = unvisited[best_slack[unvisited].argmax()]
            unvisited = unvisited[unvisited != current]
            if best_slack[current] >= 0:
                yield self._ids[current], self._ids[partners[current]], False

    def bridges(self, partners: int) -> Iterator[CandidatePair]:
        """Yield each query member's top candidates in other classes, and whether more remain."""
        targets = np.flatnonzero(~self._asks)
        for member in np.flatnonzero(self._asks):
            others = targets[self._classes[targets] != self._classes[member]]
            slack = self._slack(member, others)
            candidates = others[slack >= 0][
                np.argsort(-slack[slack >= 0], kind="stable")
            ]
            for candidate_id in self._ids[candidates[:partners]]:
                yield self._ids[member], candidate_id, len(candidates) > partners

    def _slack(self, member: int, others: np.ndarray) -> np.ndarray:
        """Return each pair's allowed number of unmatched k-mers minus its known lower bound."""
        length = self._lengths[member]
        other_lengths = self._lengths[others]
        bit_diffs = np.bitwise_count(self._bitmaps[others] ^ self._bitmaps[member])
        min_unmatched = np.maximum(
            bit_diffs.sum(axis=1, dtype=np.int64), np.abs(other_lengths - length)
        )
        return self._method.max_unmatched(other_lengths + length) - min_unmatched


def _generate_candidate_pairs(
    tiled_members: DataFrame,
    profiles: DataFrame,
    method: OrderMinHash,
    select_pairs: Callable[[_Tile], Iterator[CandidatePair]],
) -> DataFrame:
    """Return the distinct ``low`` and ``high`` id pairs selected in any tile."""

    def generate_pairs(batch: pa.RecordBatch) -> Columns:
        rows = zip(batch["bucket"].to_pylist(), batch["members"])
        tiles = (_Tile(bucket, members.as_py(), method) for bucket, members in rows)
        selected = np.fromiter(
            (pair for tile in tiles for pair in select_pairs(tile)), (np.int64, 3)
        )
        low, high = np.sort(selected[:, :2], axis=1).T
        return {"low": low, "high": high, "has_more": selected[:, 2] > 0}

    member = F.struct("node", "class_id", "asks", "length", "bitmap")
    tiles = tiled_members.join(profiles, "node").groupBy("bucket", "row", "column")
    tiles = tiles.agg(F.sort_array(F.collect_list(member)).alias("members"))
    pairs = map_batches(
        tiles, generate_pairs, "low long, high long, has_more boolean", None
    )
    return pairs.groupBy("low", "high").agg(F.max("has_more").alias("has_more"))


def _verify_candidate_pairs(
    pairs: DataFrame, profiles: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the candidate pairs that alignment confirms as near-duplicates."""

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        low_kmers, high_kmers = (
            (np.frombuffer(kmers.as_buffer(), np.uint32) for kmers in batch[name])
            for name in ("low_kmers", "high_kmers")
        )
        is_match = pa.array(map(method.are_near, low_kmers, high_kmers), pa.bool_())
        return {name: batch[name].filter(is_match) for name in ("low", "high")}

    joined = pairs.select("low", "high")
    for side in ("high", "low"):
        kmers = profiles.select("node", "kmers").toDF(side, f"{side}_kmers")
        joined = skew_join(joined, kmers, [side], "inner", sample_from=pairs)
    return map_batches(joined, verify_batch, "low long, high long", None)
