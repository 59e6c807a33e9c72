"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def compute_rule_counts(text: str | None) -> dict[str, int | bool]:
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    covered = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "base_failed": len(words) < 10 or 100 * len(covered) > 20 * len(words),
    }


def lcs_length(first: Sequence, second: Sequence) -> int:
    codes = {item: code for code, item in enumerate(second)}
    columns = np.array([codes[item] for item in second])
    row = np.zeros(len(second) + 1, int)
    for item in first:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (columns == codes.get(item, -1)))
        )
    return int(row[-1])


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def cluster_near_duplicates(texts: Mapping[int, str | None]) -> dict[int, int]:
    """Cluster texts by aligning every pair that shares enough k-mers to reach the threshold."""
    kmers, inverted_index = {}, defaultdict(set)
    for doc_id, text in texts.items():
        words = split_words((text or "").lower())
        kmers[doc_id] = [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]
        for kmer in kmers[doc_id]:
            inverted_index[kmer].add(doc_id)
    kmer_counts = {doc_id: Counter(doc_kmers) for doc_id, doc_kmers in kmers.items()}

    def is_near_duplicate(first: int, second: int) -> bool:
        min_matches = Fraction(4, 9) * (len(kmers[first]) + len(kmers[second]))
        is_candidate = (kmer_counts[first] & kmer_counts[second]).total() >= min_matches
        return is_candidate and lcs_length(kmers[first], kmers[second]) >= min_matches

    groups = set(map(frozenset, inverted_index.values()))
    pairs = {pair for group in groups for pair in combinations(sorted(group), 2)}
    return components(texts, (pair for pair in pairs if is_near_duplicate(*pair)))


def find_nearest_neighbours(
    vectors: Mapping[int, Sequence[float]], query_ids: Iterable[int], k: int
) -> dict:
    """Return each query's ``k`` nearest ids in rank order, with their cosine similarities."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    norms = np.linalg.norm(matrix, axis=1)
    neighbours = {}
    for query_id in query_ids:
        query_vector = np.array(vectors[query_id], np.float64)
        scores = (matrix * query_vector).sum(axis=1) / (
            norms * np.linalg.norm(query_vector)
        )
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        neighbours[query_id] = dict(zip(ids[top_k].tolist(), scores[top_k].tolist()))
    return neighbours


def ngram_losses(
    texts: Sequence[str | None],
    train_mask: Sequence[bool],
    order: int,
    smoothing: float,
    weight: float,
) -> list[float]:
    """Return each text's mean leave-one-out loss under an n-gram model of the training texts."""
    documents = [[*split_words((text or "").lower()), None] for text in texts]
    vocabulary = Counter(word for words in documents for word in words)
    total_tokens = vocabulary.total()

    def iter_token_ngrams(words: list) -> Iterable[list[tuple]]:
        padded = [None] * order + words
        for i in range(order, len(padded)):
            yield [
                tuple(padded[i - context_len : i + 1]) for context_len in range(order)
            ]

    ngram_counts = Counter()
    context_counts = Counter()
    for words, is_train in zip(documents, train_mask):
        for ngrams in iter_token_ngrams(words) if is_train else ():
            ngram_counts.update(ngrams)
            context_counts.update(ngram[:-1] for ngram in ngrams)

    def token_loss(ngrams: list[tuple], is_train: bool) -> float:
        prior = vocabulary[ngrams[0][0]] / total_tokens
        n_train = context_counts[()] - is_train
        prob = (1 - weight) * (
            (ngram_counts[ngrams[0]] - is_train) / n_train if n_train else prior
        )
        prob += weight * prior
        for ngram in ngrams[1:]:
            prob = (ngram_counts[ngram] - is_train + smoothing * prob) / (
                context_counts[ngram[:-1]] - is_train + smoothing
            )
        return -math.log(prob)

    return [
        sum(token_loss(ngrams, is_train) for ngrams in iter_token_ngrams(words))
        / len(words)
        for words, is_train in zip(documents, train_mask)
    ]


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def is_one_edit_apart(first: str, second: str) -> bool:
    longer, other = sorted((first, second), key=len, reverse=True)
    if len(longer) == len(other):
        return sum(a != b for a, b in zip(longer, other)) == 1
    return len(longer) == len(other) + 1 and any(
        longer[:i] + longer[i + 1 :] == other for i in range(len(longer))
    )


def find_one_edit_neighbours(words: Iterable[str]) -> dict[str, set[str]]:
    """Find words at edit distance 1 by trying every deletion and wildcard substitution."""
    neighbours = {word: set() for word in words}
    words_by_pattern = defaultdict(set)
    for word in neighbours:
        for i in range(len(word)):
            words_by_pattern[word[:i], word[i + 1 :]].add(word)
    for (prefix, suffix), group in words_by_pattern.items():
        for word in group:
            neighbours[word] |= group - {word}
            if prefix + suffix in neighbours:
                neighbours[word].add(prefix + suffix)
                neighbours[prefix + suffix].add(word)
    return neighbours


def group_spelling_variants(occurrences: Iterable[str]) -> list[tuple]:
    """Return (word, preferred form, root, count, neighbour count, form count) tuples."""
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 7 and n >= 2
    }
    neighbours = find_one_edit_neighbours(counts)
    preferred_forms = {}
    rows = []
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if best and counts[best] >= 10 * counts[word]:
            preferred_forms[word] = best
    for word in sorted(counts):
        root, form = word, preferred_forms.get(word)
        while root in preferred_forms:
            root = preferred_forms[root]
        rows.append(
            (word, form, root, counts[word], len(neighbours[word]), counts.get(form))
        )
    return rows


def merkle_leaf(row: Mapping) -> str:
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha256(
        *["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    )


def _merkle_paths(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each node's left and right sibling hashes at every level."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for path, position in zip(paths, positions):
            siblings, offset = groups[position // 16], position % 16
            path.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes, positions = [sha256(*siblings) for siblings in groups], [
            position // 16 for position in positions
        ]
    return nodes[0], paths


def merkle_proofs(rows: Sequence[Mapping]) -> list[tuple]:
    """Return (doc_id, leaf, subroot, root, proof) for each row, in leaf order."""
    leaves_by_source = defaultdict(list)
    for row in rows:
        source, doc_id = row["source"], row["doc_id"]
        key = source is not None, (source or "").encode()
        leaves_by_source[key].append(
            (doc_id is not None, doc_id or 0, merkle_leaf(row), doc_id)
        )
    groups = [sorted(leaves_by_source[key]) for key in sorted(leaves_by_source)]
    subtrees = [_merkle_paths([entry[2] for entry in group]) for group in groups]
    root, upper_paths = _merkle_paths([subroot for subroot, _ in subtrees])
    return [
        (entry[3], entry[2], subroot, root, path + upper_path)
        for group, (subroot, paths), upper_path in zip(groups, subtrees, upper_paths)
        for entry, path in zip(group, paths)
    ]


def archive_digests(pages: Sequence[tuple[int, str | None]]) -> list[tuple]:
    """Return each page's id, payload size, payload digest, record type and revisited page id."""
    first_id_by_html, digests = {}, []
    for page_id, html in sorted(pages):
        size = len((html or "").encode())
        first_id = (
            first_id_by_html.setdefault(html, page_id) if size >= 100 else page_id
        )
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digests.append((page_id, size, sha256(html or ""), *record_fields))
    return digests
