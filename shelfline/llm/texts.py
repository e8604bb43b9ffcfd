"""Represent a batch of texts as flat NumPy arrays of bytes, code points, words and 64-bit hashes."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\x0b\x0c\r"

# The multipliers and the increment of the SplitMix64 generator.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one-to-one to uniformly distributed unsigned hashes using SplitMix64."""
    mixed = values.view(np.uint64) + _GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. size - 1`` for each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return each element's segment index, where segment ``i`` is ``bounds[i]:bounds[i + 1]``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment ``bounds[i]:bounds[i + 1]``; the segments must cover all values."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = bounds[:-1] < bounds[1:]
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the bounds of each list."""
    sizes = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.append(0, sizes.cumsum(dtype=np.int64))


def filter_lists(
    values: np.ndarray, mask: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Return a list of the values selected by ``mask`` for each segment ``bounds[i]:bounds[i + 1]``."""
    indices = np.flatnonzero(mask)
    return pa.ListArray.from_arrays(
        indices.searchsorted(bounds).astype(np.int32), values[indices]
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of consecutive true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster than ``np.unique`` here."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]``, reading it in eight-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    sizes = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(n_extra_blocks) + 8
    remaining = np.repeat(sizes[long_spans], n_extra_blocks) - offsets
    blocks = (
        uint64_view[np.repeat(starts[long_spans], n_extra_blocks) + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(blocks ^ mix64(offsets)), np.cumsum(n_extra_blocks) - n_extra_blocks
    )
    return hashes + sizes.view(np.uint64) * _GOLDEN_RATIO_64


def build_byte_table(classifier: Callable[[int], int]) -> bytes:
    return bytes(classifier(byte) for byte in range(256))


_WORD_BYTE_TABLE = build_byte_table(lambda byte: byte not in WHITE_SPACE)


def _concat_texts(texts: pa.Array) -> bytes:
    """Concatenate texts with a newline after each, so no word, line or sentence spans two texts."""
    return b"\n".join([*texts.cast(pa.large_binary()).to_pylist(), b""])


def _text_offsets(sizes: pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes.to_numpy().astype(np.int64) + 1)])


class HashedWords:
    """Word hashes for a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        self.hashes, self.bounds = hashes, bounds

    @cached_property
    def text(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return owners(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``size``-gram starting at each word, and a mask of the complete ones."""
        remaining_words = self.bounds[1:][self.text] - np.arange(len(self.hashes))
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        hashes = self.hashes
        for offset in range(1, size):
            hashes = mix64(hashes) + padded[offset : offset + len(hashes)] * (
                remaining_words > offset
            )
        return mix64(hashes), remaining_words >= size


class TokenizedTexts(HashedWords):
    """A batch of non-null texts tokenized on whitespace, with the underlying bytes."""

    def __init__(self, texts: pa.Array):
        self.data = _concat_texts(texts)
        self.byte_bounds = _text_offsets(pc.binary_length(texts))
        self.starts, self.ends = find_true_runs(
            self.classify(_WORD_BYTE_TABLE).view(bool)
        )
        bounds = np.searchsorted(self.starts, self.byte_bounds)
        super().__init__(hash_spans(self.data, self.starts, self.ends), bounds)

    def classify(self, table: bytes) -> np.ndarray:
        """Map each byte through a lookup table from ``build_byte_table``."""
        return np.frombuffer(self.data.translate(table), np.uint8)


class CodePoints:
    """Lower-cased code points for a batch of non-null texts, with a newline after each text."""

    def __init__(self, texts: pa.Array):
        joined = _concat_texts(texts).decode()
        self._points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._used = np.flatnonzero(np.bincount(self._points))
        self.bounds = _text_offsets(pc.utf8_length(texts))

    def classify(self, classifier: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map each character through ``classifier``, calling it once per distinct code point."""
        table = np.zeros(self._used.max(initial=0) + 1, dtype)
        table[self._used] = [
            classifier(chr(code_point).lower()[0]) for code_point in self._used
        ]
        return table[self._points]
