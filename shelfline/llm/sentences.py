"""Split texts into sentences and extract hashed word features for each sentence."""

import unicodedata

import numpy as np
import pyarrow as pa

from shelfline.llm.texts import (
    CodePoints,
    hash_spans,
    mix64,
    is_run_start,
    owners,
    find_true_runs,
)

_SENTENCE_ENDS = ".!?\n。！？"
# Prefixes of these lengths act as stems, so that inflections of a word share features.
_STEM_LENGTHS = (4, 5, 6, 7)
_BETWEEN_WORDS, _BETWEEN_SENTENCES = 0, 1
_CODE_BYTES = 2


def _encode_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return max(ord(character) % 2**16, _BETWEEN_SENTENCES + 1)
    return _BETWEEN_SENTENCES if character in _SENTENCE_ENDS else _BETWEEN_WORDS


class Sentences:
    """Sentences with at least one word. Text ``i`` has sentences ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are code point offsets in the text, from a sentence's first word to its last.
    """

    def __init__(self, texts: pa.Array):
        code_points = CodePoints(texts)
        codes = code_points.classify(_encode_character, np.uint16)
        self._data = codes.tobytes()
        self._word_starts, self._word_ends = find_true_runs(codes > _BETWEEN_SENTENCES)
        terminators_before = np.flatnonzero(codes == _BETWEEN_SENTENCES).searchsorted(
            self._word_starts
        )
        self._opens = is_run_start(terminators_before)
        starts = self._word_starts[self._opens]
        ends = self._word_ends[np.roll(self._opens, -1)]
        self.bounds = starts.searchsorted(code_points.bounds)
        self.text = owners(self.bounds)
        self.starts = starts - code_points.bounds[self.text]
        self.ends = ends - code_points.bounds[self.text]

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and hash of every lower-cased word, stem and word bigram."""
        sentence_ids = np.cumsum(self._opens) - 1
        starts = _CODE_BYTES * self._word_starts
        ends = _CODE_BYTES * self._word_ends
        word_hashes = hash_spans(self._data, starts, ends)
        bigram_ends = np.flatnonzero(~self._opens)
        feature_sentence_ids = [sentence_ids, sentence_ids[bigram_ends]]
        feature_hashes = [
            word_hashes,
            mix64(word_hashes[bigram_ends - 1]) + word_hashes[bigram_ends],
        ]
        for stem_bytes in (_CODE_BYTES * length for length in _STEM_LENGTHS):
            long_words = np.flatnonzero(ends - starts > stem_bytes)
            feature_sentence_ids.append(sentence_ids[long_words])
            feature_hashes.append(
                hash_spans(
                    self._data, starts[long_words], starts[long_words] + stem_bytes
                )
            )
        return np.concatenate(feature_sentence_ids), np.concatenate(
            feature_hashes
        ).view(np.int64)
