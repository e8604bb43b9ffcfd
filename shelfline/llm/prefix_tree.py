"""Exact Jaccard similarity join of two bounded lists of sets, using a prefix tree.

The build side is stored in a trie, with each set as a path of its tokens in global order. The sets
on the probe side traverse the trie as a batch. The overlap with a prefix is computed once for all
sets that share it. A probe is pruned from a subtree as soon as its current overlap, plus the lower
of the two sides' remaining token counts, cannot reach the threshold for the subtree's smallest set.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction

import numpy as np

from shelfline.llm.texts import distinct, is_run_start

# Maximum number of 64-bit words in the bitmap for one batch of probes.
_MAX_TABLE_WORDS = 2**21


@dataclass(slots=True)
class _Node:
    """A path-compressed trie node, with pruning bounds over the sets in its subtree."""

    tokens: np.ndarray
    longest_rest: int = 0
    smallest_size: int = 2**62
    sets: list[int] = field(default_factory=list)
    children: dict[int, "_Node"] = field(default_factory=dict)

    def split(self, idx: int) -> None:
        child = replace(self, tokens=self.tokens[idx:])
        self.longest_rest += len(child.tokens)
        self.tokens, self.sets, self.children = (
            self.tokens[:idx],
            [],
            {int(child.tokens[0]): child},
        )


def _build_trie(paths: Sequence[np.ndarray], sizes: Sequence[int]) -> _Node:
    root = _Node(np.empty(0, np.int64))
    for set_id, (suffix, size) in enumerate(zip(paths, sizes)):
        node = root
        while len(suffix):
            node = node.children.setdefault(int(suffix[0]), _Node(suffix))
            prefix_len = min(len(node.tokens), len(suffix))
            mismatches = np.flatnonzero(node.tokens[:prefix_len] != suffix[:prefix_len])
            prefix_len = mismatches[0] if len(mismatches) else prefix_len
            if prefix_len < len(node.tokens):
                node.split(prefix_len)
            suffix = suffix[prefix_len:]
            node.longest_rest = max(node.longest_rest, len(suffix))
            node.smallest_size = min(node.smallest_size, size)
        node.sets.append(set_id)
    return root


class _ProbeBitmap:
    """A bitmap with one bit per token and probe, for matching a trie node 64 tokens at a time."""

    def __init__(self, probes: Sequence[np.ndarray], num_words: int):
        tokens = np.concatenate(probes)
        probe_ids = np.repeat(np.arange(len(probes)), [len(probe) for probe in probes])
        self._bits = np.zeros((num_words, len(probes)), np.uint64)
        np.add.at(
            self._bits.ravel(),
            (tokens >> 6) * len(probes) + probe_ids,
            _token_bitmask(tokens),
        )
        cumulative_counts = np.bitwise_count(self._bits).cumsum(axis=0, dtype=np.int32)
        self._after_word = cumulative_counts[-1] - cumulative_counts

    def overlap(self, tokens: np.ndarray, probes: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(is_run_start(tokens >> 6))
        masks = np.add.reduceat(_token_bitmask(tokens), starts)
        matches = self._bits[(tokens[starts] >> 6)[:, None], probes] & masks[:, None]
        return np.bitwise_count(matches).sum(axis=0, dtype=np.int64)

    def tokens_after(self, token: int, probes: np.ndarray) -> np.ndarray:
        word_index, bit_index = divmod(token, 64)
        remaining_in_word = np.bitwise_count(
            self._bits[word_index][probes] >> bit_index >> 1
        )
        return self._after_word[word_index][probes] + remaining_in_word


def _token_bitmask(tokens: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (tokens & 63).astype(np.uint64)


def _traverse_trie(
    root: _Node,
    bitmap: _ProbeBitmap,
    sizes: np.ndarray,
    probe_sizes: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each build-side set reached, and the probes that match it.

    Sets of sizes ``a`` and ``b`` with overlap ``o`` meet threshold ``t`` if ``o >= t (a + b - o)``.
    """
    size_coef = threshold.numerator
    overlap_coef = threshold.numerator + threshold.denominator
    all_probes = np.arange(len(probe_sizes))
    stack = [(child, all_probes, 0) for child in root.children.values()]
    while stack:
        node, probes, overlap = stack.pop()
        overlap = overlap + bitmap.overlap(node.tokens, probes)
        remaining = np.minimum(
            bitmap.tokens_after(int(node.tokens[-1]), probes), node.longest_rest
        )
        required = size_coef * (probe_sizes[probes] + node.smallest_size)
        is_candidate = overlap_coef * (overlap + remaining) >= required
        probes, overlap = probes[is_candidate], overlap[is_candidate]
        if not len(probes):
            continue
        for set_id in node.sets:
            is_match = overlap_coef * overlap >= size_coef * (
                probe_sizes[probes] + sizes[set_id]
            )
            yield set_id, probes[is_match]
        stack += [(child, probes, overlap) for child in node.children.values()]


def _reindex_tokens(
    sets: Sequence[np.ndarray], vocabulary: np.ndarray
) -> list[np.ndarray]:
    """Map tokens to indices in the sorted vocabulary, preserving order and dropping unknowns."""
    indices = (
        vocabulary.searchsorted(tokens).clip(max=len(vocabulary) - 1) for tokens in sets
    )
    return [idx[vocabulary[idx] == tokens] for idx, tokens in zip(indices, sets)]


def find_similar_sets(
    sets: Sequence[np.ndarray], sizes: np.ndarray, stored: int, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a set's index with a batch of matching set indices, emitting each similar pair once.

    The first ``stored`` sets are joined with the remaining sets, or self-joined if none remain.
    Each set's tokens must be ascending. Tokens unique to a set may be omitted, but ``sizes`` must
    still count them.
    """
    tokens = np.sort(np.concatenate(sets))
    vocabulary = distinct(tokens[~is_run_start(tokens)])
    if not len(vocabulary):
        return
    paths = _reindex_tokens(sets, vocabulary)
    root = _build_trie(paths[:stored], sizes[:stored].tolist())
    num_words = len(vocabulary) // 64 + 1
    batch_size = max(_MAX_TABLE_WORDS // num_words, 1)
    for start in range(stored % len(sets), len(sets), batch_size):
        bitmap = _ProbeBitmap(paths[start : start + batch_size], num_words)
        for set_id, probes in _traverse_trie(
            root, bitmap, sizes, sizes[start : start + batch_size], threshold
        ):
            matches = start + probes[start + probes > set_id]
            if len(matches):
                yield set_id, matches
