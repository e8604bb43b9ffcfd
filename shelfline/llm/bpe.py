"""Byte-level BPE using greedy longest matching with backtracking instead of iterative merges.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of
its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder picks
the longest token compatible with the previous one and backtracks when there is none. Each prefix
has a unique tokenization, so no position is visited twice and encoding runs in linear time.

Bytes are represented as Latin-1 strings because the Aho-Corasick automaton requires strings.
"""

import base64
import os
import struct
from collections.abc import Mapping
from functools import partial
from itertools import repeat
from operator import add
from pathlib import Path
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfline.llm.memo import Memo
from shelfline.llm.tasks import limit_arrow_batches, share, sanitise_text

# The published pre-tokenization pattern for the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

_NO_MERGE = 2**32
_ID_BYTES = 4


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file in which each line holds a Base64-encoded token, a space and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _is_valid_token_pair(ranks: Mapping[str, int], pair: tuple[str, str]) -> bool:
    """Check whether merging the pair's bytes, lowest rank first, reproduces the same two tokens."""
    joined, get_rank = pair[0] + pair[1], ranks.get
    if joined in ranks:
        return False
    parts, boundary = list(joined), len(pair[0]) - 1
    merge_ranks = list(map(get_rank, map(add, joined, joined[1:]), repeat(_NO_MERGE)))
    for last_index in range(len(merge_ranks) - 1, 0, -1):
        index = merge_ranks.index(min_rank := min(merge_ranks))
        if index == boundary or min_rank == _NO_MERGE:
            return False
        boundary -= index < boundary
        merged = parts[index] = parts[index] + parts.pop(index + 1)
        del merge_ranks[index]
        if index:
            merge_ranks[index - 1] = get_rank(parts[index - 1] + merged, _NO_MERGE)
        if index < last_index:
            merge_ranks[index] = get_rank(merged + parts[index + 1], _NO_MERGE)
    return True


class _PieceEncoder:
    """Encodes one match of the split pattern. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._shorter = {token: self._longest_prefix(token) for token in self._ranks}
        self._matcher = ahocorasick.Automaton()
        for token in self._ranks:
            self._matcher.add_word(token, (len(token) - 1, token))
        self._matcher.make_automaton()
        self._compatible = Memo(partial(_is_valid_token_pair, self._ranks))

    def _longest_prefix(self, token: str) -> str | None:
        prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
        return next(filter(self._ranks.__contains__, prefixes), None)

    def encode(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        tokens = [data] if data in self._ranks else self._backtrack(data)
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens))

    def _backtrack(self, data: str) -> list[str]:
        # Matches are ordered by end index, so the last match for each start index is the longest.
        longest_matches = [""] * (len(data) + 1)
        for end_index, (offset, token) in self._matcher.iter(data):
            longest_matches[end_index - offset] = token

        is_compatible = self._compatible
        longest_prefixes = self._shorter
        tokens = []
        position = 0
        token = longest_matches[0]
        while token != "":
            if token is None:
                position -= len(tokens[-1])
                token = longest_prefixes[tokens.pop()]
            elif not tokens or is_compatible[tokens[-1], token]:
                tokens.append(token)
                position += len(token)
                token = longest_matches[position]
            else:
                token = longest_prefixes[token]
        return tokens


class BacktrackingEncoder:
    """Encodes one full text at a time, caching the encodings of frequent pieces."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._split = regex.compile(pattern)
        self._pieces = Memo(_PieceEncoder(ranks).encode)

    def encode(self, text: str) -> bytes:
        """Return the text's token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._pieces.__getitem__, self._split.findall(text)))


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    packed = packed.fill_null(b"")
    end_offsets = np.cumsum(pc.binary_length(packed).to_numpy()) // _ID_BYTES
    ids = np.frombuffer(b"".join(packed.to_pylist()), "<i4")
    return pa.ListArray.from_arrays(
        np.concatenate([[0], end_offsets]).astype(np.int32), ids
    )


class BytePairTokenizer:
    """Column functions that encode and decode with one vocabulary, without special tokens.

    Token ids are either an ``array<int>`` or ``packed`` into a binary of little-endian unsigned
    32-bit integers, the format used by training shards. Each row is processed independently,
    regardless of its length or other columns. Both encoding and decoding treat null as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        limit_arrow_batches(spark)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._encoder = share(spark, BacktrackingEncoder(ranks, pattern))
        self._tokens = share(
            spark,
            pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()),
        )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | Path | None = None) -> Self:
        """Load a rank file, defaulting to the 50,000-token vocabulary in ``TOKENIZER_DIR``."""
        return cls(
            spark, read_ranks(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        )

    def encode(self, text: Column | str, *, packed: bool = False) -> Column:
        encoder = self._encoder

        @arrow_udf("binary" if packed else "array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            ids = pa.array(map(encoder.value.encode, texts.to_pylist()), pa.binary())
            return ids if packed else _unpack_token_ids(ids)

        return bpe_encode(sanitise_text(text))

    def decode(self, ids: Column | str, *, packed: bool = False) -> Column:
        """Decode token ids to bytes, which may end mid-character. Unknown ids raise an error."""
        vocabulary = self._tokens

        @arrow_udf("binary")
        def bpe_decode(batch: pa.Array) -> pa.Array:
            id_lists = _unpack_token_ids(batch) if packed else batch
            token_bytes = vocabulary.value.take(id_lists.flatten())
            if token_bytes.null_count:
                raise ValueError("an id is null or not in the vocabulary")
            offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
            return pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")

        return bpe_decode(ids)
