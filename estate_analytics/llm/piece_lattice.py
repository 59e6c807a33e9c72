"""Segment words into SentencePiece BPE pieces using a lattice built with DataFrame operations.

Each word's substrings are joined to the piece table, the resulting edges are grouped by word, and
``aggregate`` finds the best path with the Viterbi algorithm.

BPE scores are merge ranks, so summing them would not reproduce SentencePiece's segmentation.
Instead, an edge's cost is the list of merges that build its piece, and a path's cost is all its
edges' merges in the order they would be applied. Costs are compared lexicographically: the better
list has the better merge at the first difference, or has a merge where the other has ended. The
best path is then exactly the result of greedy merging.

A single character needs no merge and is always valid, so it needs no edge: a path may skip
characters, which are encoded after the best path is selected. This nearly halves the lattice.

Words of any length use the same code path. Substrings are extracted from short windows, and after
each chunk of edges the aggregation prunes positions that no later edge can start from and commits
the entries common to all remaining paths. This keeps the work linear in the word length.
"""

from collections import defaultdict
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from estate_analytics.llm.batches import get_binary_buffers
from estate_analytics.llm.words import Words, split_at

SPACE_MARK = "▁"
NORMALIZATION_PROBE = " Two  ﬁne\tlines\n"

# Edges and paths are flat arrays of bit-packed integers. A merge packs its rank, its position in
# the word, and the ID of the chain of better merges it triggers. A piece packs its end, size and
# ID, and sorts after every merge. PLACE_BITS is wide enough for a position in any string.
RANK_BITS, PLACE_BITS, CHAIN_BITS = 20, 31, 11
PIECE_FLAG = 1 << RANK_BITS + PLACE_BITS + CHAIN_BITS
SIZE_BITS, ID_BITS = 11, 20
NO_ID = 2**ID_BITS - 1
WINDOW = 64
EDGES_PER_CHUNK = 128

# Flags for where a byte trigram occurs in any piece: at the start, at the end, after the start,
# before the end.
STARTS, ENDS, NOT_FIRST, NOT_LAST = 1, 2, 4, 8
INVALID_UTF8_BYTE = 0xFF

Merge = tuple[int, int]


class PieceModel:
    """A BPE model with byte fallback and no normalization other than adding a leading space.

    Pieces are stored with plain spaces instead of ``SPACE_MARK``. Other model types raise
    ``ValueError``.
    """

    def __init__(self, path: str):
        self.proto = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=self.proto)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        self.ids = {
            processor.id_to_piece(i).replace(SPACE_MARK, " "): i for i in regular_ids
        }
        self.first_byte_id = processor.piece_to_id("<0x00>")
        self.longest_piece = max(map(len, self.ids))
        ranks = np.unique(
            [-processor.get_score(i) for i in self.ids.values()], return_inverse=True
        )
        self._ranks = dict(zip(self.ids, ranks[1].tolist()))

        preserves_text = processor.normalize(
            NORMALIZATION_PROBE
        ) == f" {NORMALIZATION_PROBE}".replace(" ", SPACE_MARK)
        fits_bit_fields = (
            len(processor) < 1 << ID_BITS and self.longest_piece < 1 << SIZE_BITS
        )
        if not (
            fits_bit_fields
            and preserves_text
            and processor.is_byte(self.first_byte_id)
            and _is_bpe(processor)
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )

    def triple_roles(self) -> np.ndarray:
        """Return position flags per byte trigram. Two-byte pieces set ``STARTS`` for any third byte."""
        roles = np.zeros((256, 256, 256), np.uint8)
        roles[:, 0x80:0xC0] = (
            STARTS  # Never split a UTF-8 character, even an out-of-vocabulary one.
        )
        for piece in map(str.encode, self.ids):
            if len(piece) == 2:
                roles[tuple(piece)] |= STARTS
            for i in range(len(piece) - 2):
                role = (NOT_FIRST if i else STARTS) | (
                    NOT_LAST if i + 3 < len(piece) else ENDS
                )
                roles[tuple(piece[i : i + 3])] |= role
        return roles.ravel()

    @cached_property
    def table(self) -> pa.Table:
        """Lookup table of each ``piece`` reachable by merging, its ``id`` and ascending ``merges``."""
        piece_chains = {
            piece: chains for piece in self.ids if (chains := self._chains(piece))
        }
        chain_keys = {
            (chain[0][0], _get_subsequent_merges(chain))
            for chains in piece_chains.values()
            for chain in chains
        }
        chain_ids = defaultdict(dict)
        for rank, subsequent_merges in sorted(chain_keys):
            chain_ids[rank][subsequent_merges] = len(chain_ids[rank])
        if any(
            len(ids_for_rank) > 1 << CHAIN_BITS for ids_for_rank in chain_ids.values()
        ):
            raise ValueError("A merge of the model sets off too many different chains")

        def encode_cost(chain: list[Merge]) -> int:
            rank, position = chain[0]
            return (rank << PLACE_BITS | position) << CHAIN_BITS | chain_ids[rank][
                _get_subsequent_merges(chain)
            ]

        merges = [
            [encode_cost(chain) for chain in chains] for chains in piece_chains.values()
        ]
        ids = pa.array([self.ids[piece] for piece in piece_chains], pa.int32())
        return pa.table({"piece": list(piece_chains), "id": ids, "merges": merges})

    def _chains(self, piece: str) -> list[list[Merge]] | None:
        """Return the merge chains that build a piece, or None if merging cannot produce it.

        A merge can enable a better-ranked merge, which is then applied immediately. Such merges
        form a chain.
        """
        boundaries = list(range(len(piece) + 1))
        chains = []
        while len(boundaries) > 2:
            pairs = [
                (piece[start:stop], start)
                for start, stop in zip(boundaries, boundaries[2:])
            ]
            merges = [
                (self._ranks[pair], start)
                for pair, start in pairs
                if pair in self._ranks
            ]
            if not merges:
                return None
            if not chains or min(merges) > chains[-1][0]:
                chains.append([])
            chains[-1].append(min(merges))
            del boundaries[boundaries.index(min(merges)[1]) + 1]
        return chains


def split_between_pieces(texts: pa.Array, triple_roles: np.ndarray) -> Words:
    """Split texts at positions that no piece can span, based on the two bytes on each side."""
    offsets, data = get_binary_buffers(texts)
    prev_bytes = np.roll(data, 1)
    next_bytes = np.roll(data, -1)
    text_starts = offsets[offsets < len(data)]
    prev_bytes[text_starts] = next_bytes[text_starts - 1] = INVALID_UTF8_BYTE
    right_roles = triple_roles[
        (prev_bytes.astype(np.int32) << 8 | data) << 8 | next_bytes
    ]
    left_roles = np.roll(right_roles, 1)
    inside_piece = (left_roles & NOT_LAST > 0) & (right_roles & NOT_FIRST > 0)
    return split_at(
        offsets, data, (right_roles & STARTS | left_roles & ENDS == 0) & ~inside_piece
    )


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Replace each row's ``word`` with its token ``ids``. The other columns must form a unique key.

    Words must be non-empty. No shuffle is needed if the input is partitioned by a subset of the key
    columns. All of a word's edges, a few per character, are held in memory in one task.
    """
    keys = [name for name in words.columns if name != "word"]
    start, size = F.col("start"), F.col("size")
    window_pattern = (
        f"(?s)(?=(.{{1,{WINDOW + model.longest_piece - 1}}})).{{1,{WINDOW}}}"
    )
    exploded_windows = F.posexplode(
        F.regexp_extract_all("word", F.lit(window_pattern), 1)
    )
    windows = words.select(*keys, exploded_windows.alias("number", "window"))
    starts = F.sequence(F.lit(0), F.least(F.length("window"), F.lit(WINDOW)) - 1)
    # Emit each window's first character as an unmatched span so windows without edges are retained.
    min_size = F.least(start + 1, F.lit(2))
    max_size = F.least(F.length("window") - start, F.lit(model.longest_piece))
    spans = windows.withColumn("start", F.explode(starts)).where(min_size <= max_size)
    spans = spans.withColumn("size", F.explode(F.sequence(min_size, max_size)))
    spans = spans.withColumn("piece", F.substring("window", start + 1, size))

    # Safe to broadcast: the model has fewer than 2**ID_BITS pieces.
    pieces = F.broadcast(words.sparkSession.createDataFrame(model.table))
    edges = spans.join(pieces, "piece", "left").where(
        F.col("id").isNotNull() | (size == 1)
    )
    window_struct = F.when(size == 1, F.struct("number", "window")).alias("window")
    lattices = (
        edges.select(*keys, window_struct, _build_edge(model).alias("edge"))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list("window"))["window"].alias("windows"),
            F.sort_array(F.collect_list("edge")).alias("edges"),
        )
    )
    ids = _evaluate_once(_best_path(model), lambda path: _path_to_ids(path, model))
    return lattices.select(*keys, ids.alias("ids"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so it is evaluated once however often ``func`` uses it."""
    return F.transform(F.array(value), func)[0]


def _pack_piece(start: Column, size: Column, piece_id: Column | int) -> Column:
    span = F.shiftleft(start.cast("long") + size, SIZE_BITS) + size
    return PIECE_FLAG + F.shiftleft(span, ID_BITS) + piece_id


def _piece_end(piece: Column) -> Column:
    return F.shiftright(piece - PIECE_FLAG, SIZE_BITS + ID_BITS).cast("int")


def _piece_start(piece: Column) -> Column:
    return _piece_end(piece) - F.shiftright(piece, ID_BITS).bitwiseAND(
        2**SIZE_BITS - 1
    ).cast("int")


def _build_edge(model: PieceModel) -> Column:
    """Build an array of a piece and its merges, positioned in the word; null for unmatched spans."""
    position = (F.col("number") * WINDOW + F.col("start")).cast("long")
    merge_offset = F.shiftleft(position, CHAIN_BITS)
    # Unrolled so the array goes through codegen; ``transform`` would be interpreted.
    merges = [F.get("merges", i) + merge_offset for i in range(model.longest_piece - 1)]
    piece = _pack_piece(position, F.col("size"), F.col("id"))
    edge = F.slice(F.array(piece, *merges), 1, F.size("merges") + 1)
    return F.when(F.col("id").isNotNull(), edge)


def _best_path(model: PieceModel) -> Column:
    """Run Viterbi over a word's ``edges``, sorted by end position, to find the best path.

    The state holds the best ``paths`` to each position from ``base`` onward, excluding the pieces
    already committed to ``settled``. The last path also applies to all later positions. Returns the
    pieces of the best full path, followed by a sentinel with ``NO_ID`` past the end of the word.
    """
    word_length = (F.size("windows") - 1) * WINDOW + F.length(
        F.element_at("windows", -1)
    )
    sentinel = _pack_piece(word_length, F.lit(1), NO_ID)

    def make_state(base: Column, paths: Column, settled: Column) -> Column:
        return F.struct(
            base.alias("base"), paths.alias("paths"), settled.alias("settled")
        )

    def extract_pieces(path: Column) -> Column:
        return F.filter(path, lambda entry: entry >= PIECE_FLAG)

    def relax_chunk(state: Column, chunk_start: Column) -> Column:
        def relax_edge(paths: Column, edge: Column) -> Column:
            best_path = F.element_at(paths, -1)
            end = _piece_end(edge[0]) - state.base
            prefix = F.coalesce(
                F.get(paths, _piece_start(edge[0]) - state.base), best_path
            )
            candidate = F.sort_array(F.concat(prefix, edge))
            padding = F.array_repeat(best_path, end - F.size(paths))
            updated_paths = F.concat(
                F.slice(paths, 1, end), padding, F.array(candidate)
            )
            return F.when(candidate < best_path, updated_paths).otherwise(paths)

        chunk = F.slice("edges", chunk_start + 1, EDGES_PER_CHUNK)
        return make_state(
            state.base, F.aggregate(chunk, state.paths, relax_edge), state.settled
        )

    def prune_state(state: Column) -> Column:
        """Keep only the latest paths and factor out common entries, which cannot affect ranking."""
        num_dropped = F.greatest(
            F.size(state.paths) - model.longest_piece - 1, F.lit(0)
        )
        active_paths = F.slice(state.paths, num_dropped + 1, model.longest_piece + 1)

        def commit_common(common: Column) -> Column:
            remainders = F.transform(
                active_paths, lambda path: F.array_except(path, common)
            )
            return make_state(
                state.base + num_dropped,
                remainders,
                F.concat(state.settled, extract_pieces(common)),
            )

        common = F.aggregate(
            active_paths,
            active_paths[0],
            lambda acc, path: F.array_intersect(acc, path),
        )
        return _evaluate_once(F.array_remove(common, sentinel), commit_common)

    def process_chunk(state: Column, chunk_start: Column) -> Column:
        pruned = F.when(chunk_start == 0, state).otherwise(prune_state(state))
        return _evaluate_once(pruned, lambda state: relax_chunk(state, chunk_start))

    def finalize(state: Column) -> Column:
        return F.sort_array(
            F.concat(state.settled, extract_pieces(F.element_at(state.paths, -1)))
        )

    initial_state = make_state(F.lit(0), F.array(F.array(sentinel)), F.array()).cast(
        "struct<base: int, paths: array<array<long>>, settled: array<long>>"
    )
    chunk_starts = F.sequence(F.lit(0), F.size("edges"), F.lit(EDGES_PER_CHUNK))
    return F.aggregate(chunk_starts, initial_state, process_chunk, finalize)


def _path_to_ids(path: Column, model: PieceModel) -> Column:
    """Return the token IDs for a path's pieces and the characters it skips."""

    def char_at(position: Column) -> Column:
        window = F.col("windows")[(position / WINDOW).cast("int")]
        return F.substring(window, position % WINDOW + 1, 1)

    def encode_gap_and_piece(piece: Column, index: Column) -> Column:
        prev_end = F.coalesce(_piece_end(F.get(path, index - 1)), F.lit(0))
        gap_positions = F.sequence(prev_end, _piece_start(piece) - 1)
        gap_ids = F.transform(
            gap_positions, lambda position: _encode_character(char_at(position), model)
        )
        piece_ids = F.array(piece.bitwiseAND(NO_ID).cast("int"))
        return F.when(prev_end == _piece_start(piece), piece_ids).otherwise(
            F.concat(F.flatten(gap_ids), piece_ids)
        )

    return F.array_remove(F.flatten(F.transform(path, encode_gap_and_piece)), NO_ID)


def _encode_character(character: Column, model: PieceModel) -> Column:
    """Return a character's token ID, falling back to its byte IDs if it is out of vocabulary."""
    char_to_id = {
        piece: piece_id for piece, piece_id in model.ids.items() if len(piece) == 1
    }
    position = F.instr(F.lit("".join(char_to_id)), character)
    # Use one literal that is constant-folded into an array; thousands would slow down planning.
    ids = F.split(F.lit(" ".join(map(str, char_to_id.values()))), " ").cast(
        "array<int>"
    )
    byte_ids = F.transform(
        F.regexp_extract_all(F.hex(character), F.lit(".."), 0),
        lambda hex_byte: model.first_byte_id + F.conv(hex_byte, 16, 10).cast("int"),
    )
    return F.when(position > 0, F.array(F.element_at(ids, position))).otherwise(
        byte_ids
    )


def _get_subsequent_merges(chain: list[Merge]) -> tuple[Merge, ...]:
    """Return a chain's later merges, positioned relative to its first, as a best-first sort key."""
    return *((rank, position - chain[0][1]) for rank, position in chain[1:]), (
        1 << RANK_BITS,
        0,
    )


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect a BPE model by its lack of n-best segmentation, which unigram models support."""
    try:
        return not processor.nbest_encode(NORMALIZATION_PROBE, nbest_size=2)
    except RuntimeError:
        return True
