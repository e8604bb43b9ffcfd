"""Cheap quality heuristics that separate prose from fragments, repetition, markup and all-caps text."""

from functools import cached_property

import numpy as np

from shelfline.llm.texts import (
    TokenizedTexts,
    build_byte_table,
    hash_spans,
    mix64,
    is_run_start,
    owners,
    sum_segments,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_CAPITALS_SHARE = 0.5
SYMBOLS = b"#*$%&|<>"

_REPEAT_WINDOW = 3
_IS_SYMBOL = build_byte_table(lambda byte: byte in SYMBOLS)
_IS_CAPITAL = build_byte_table(lambda byte: ord("A") <= byte <= ord("Z"))
_IS_LINE_FEED = build_byte_table(lambda byte: byte == ord("\n"))
_IS_CONTINUATION_BYTE = build_byte_table(lambda byte: 0x80 <= byte < 0xC0)


class TextCounts:
    """Lazily computed quality metrics, each an array with one value per text."""

    def __init__(self, words: TokenizedTexts):
        self._words = words
        self.n_words = np.diff(words.bounds)

    def _bytes_in(self, table: bytes) -> np.ndarray:
        match_offsets = np.flatnonzero(self._words.classify(table).view(bool))
        return np.diff(match_offsets.searchsorted(self._words.byte_bounds))

    @cached_property
    def word_chars(self) -> np.ndarray:
        words = self._words
        word_bytes = sum_segments(words.ends - words.starts, words.bounds)
        return word_bytes - self._bytes_in(_IS_CONTINUATION_BYTE)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._bytes_in(_IS_SYMBOL)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line in the same text."""
        words = self._words
        ends = np.flatnonzero(words.classify(_IS_LINE_FEED).view(bool))
        starts = ends - np.diff(ends, prepend=-1) + 1
        has_words = words.starts.searchsorted(starts) < words.starts.searchsorted(ends)
        starts, ends = starts[has_words], ends[has_words]
        text_ids = owners(starts.searchsorted(words.byte_bounds))
        line_hashes = hash_spans(words.data, starts, ends) ^ mix64(text_ids)
        order = line_hashes.argsort()
        return np.bincount(
            text_ids[order[~is_run_start(line_hashes[order])]],
            minlength=len(self.n_words),
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a trigram that occurs at least twice in the same text."""
        words = self._words
        ngram_hashes, is_complete = words.windows(_REPEAT_WINDOW)
        starts = np.flatnonzero(is_complete)
        ngram_hashes = ngram_hashes[starts] + words.text[starts].view(np.uint64)
        order = ngram_hashes.argsort()
        duplicate_indices = np.flatnonzero(~is_run_start(ngram_hashes[order]))
        repeat_starts = starts[
            order[np.concatenate([duplicate_indices, duplicate_indices - 1])]
        ]
        is_covered = np.zeros(len(is_complete), bool)
        for offset in range(_REPEAT_WINDOW):
            is_covered[repeat_starts + offset] = True
        return sum_segments(is_covered, words.bounds)

    @cached_property
    def base_failed(self) -> np.ndarray:
        """Whether each text fails the base rules by being too short or too repetitive."""
        is_repetitive = 100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words
        return (self.n_words < MIN_WORDS) | is_repetitive

    @cached_property
    def is_prose(self) -> np.ndarray:
        """Whether each text is usable for training: passes the base rules, with few symbols and capitals."""
        has_few_symbols = self.n_symbols <= MAX_SYMBOLS_PER_WORD * self.n_words
        has_few_capitals = (
            self._bytes_in(_IS_CAPITAL) <= MAX_CAPITALS_SHARE * self.word_chars
        )
        return ~self.base_failed & has_few_symbols & has_few_capitals
