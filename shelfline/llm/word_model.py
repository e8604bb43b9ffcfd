"""Per-language word n-gram models, trained on all the prose in a corpus.

Each is a modified Kneser-Ney model over 64-bit word hashes, with no frequency cutoff. The unigram
backoff mass is spread over all spellings in proportion to the vocabulary share of their word shape
(such as "initial capital, trailing comma"), so out-of-vocabulary words also get a probability.

Such a model overfits its training texts, so it stores counts instead of probabilities and scores
each text leave-one-out, after subtracting that text's own contribution. Only the discounts (three
per language and order) still come from the whole corpus.

Most n-grams occur once, so a full n-gram table would be many times larger than the corpus. Instead,
texts are stored as word ids in batches (``Lot``), and each batch receives the corpus-wide counts of
its own n-grams, from the highest order to the lowest.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.llm.hash_arrays import max_broadcast_entries
from shelfline.llm.kneser_ney import check_order
from shelfline.llm.lots import (
    LOT_SCHEMA,
    Lot,
    find_first_indices,
    group_equal_keys,
    pack,
    saved_lots,
    unpack,
)
from shelfline.llm.tasks import iter_chunks, checkpoint_to_storage
from shelfline.llm.texts import (
    HashedWords,
    TokenizedTexts,
    build_byte_table,
    mix64,
    is_run_start,
    owners,
)

_SCORE_COLUMNS = ("log_probability", "unigram_log_probability")
# Assumed number of spellings that share a word shape's probability mass.
_OOV_VOCABULARY_SIZE = 1e9
_SHAPE_BITS = 0b11111
_WORDS_PER_BATCH = 1_000_000
# Small enough for a slice's arrays to fit in the CPU cache.
_WORDS_PER_SLICE = 2**14
_MIN_BUCKET_BYTES = 2**19
_MAX_BUCKET_BYTES = 2**25
# Aggregation passes per order. Middle-order n-grams are numerous and are counted at peak disk
# usage; unigrams are few.
_LONGEST_TURNS = 3
_MIDDLE_TURNS = 5
_WORD_TURNS = 2


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    class_matches = (
        byte >= 0x80 or character.islower(),
        character.isupper(),
        character.isdigit(),
        True,
    )
    return class_matches.index(True)


_FIRST_BYTE_SHAPES = np.frombuffer(
    build_byte_table(lambda byte: 8 * _classify_byte(byte)), np.uint8
)
_LAST_BYTE_SHAPES = np.frombuffer(
    build_byte_table(
        lambda byte: {".": 4, ",": 5}.get(chr(byte), _classify_byte(byte))
    ),
    np.uint8,
)


def _shapes(words: TokenizedTexts) -> np.ndarray:
    data = np.frombuffer(words.data, np.uint8)
    return (
        _FIRST_BYTE_SHAPES[data[words.starts]] + _LAST_BYTE_SHAPES[data[words.ends - 1]]
    )


class _Chunk(NamedTuple):
    """Metadata for a chunk of texts, plus the hash and shape of each word."""

    facts: pa.RecordBatch
    hashes: np.ndarray
    shapes: np.ndarray


def _pack_batch(model_id: int, chunks: list[_Chunk]) -> pa.RecordBatch:
    """Serialize the texts' metadata, vocabulary and word ids; frequent words get the lowest ids."""
    metadata, hashes, shapes = zip(*chunks)
    metadata, hashes, shapes = (
        pa.concat_batches(metadata),
        np.concatenate(hashes),
        np.concatenate(shapes),
    )
    first_idx, group_ids = group_equal_keys(hashes)
    by_frequency = (-np.bincount(group_ids)).argsort(kind="stable")
    hash_deltas = np.diff(hashes[first_idx[by_frequency]], prepend=np.uint64(0))
    serialized_metadata = [
        part.serialize().to_pybytes() for part in (metadata.schema, metadata)
    ]
    parts = [
        *serialized_metadata,
        *map(
            pack,
            (
                hash_deltas,
                shapes[first_idx[by_frequency]],
                by_frequency.argsort()[group_ids],
            ),
        ),
    ]
    return pa.record_batch(
        {"model": [model_id], "terms": [len(hashes)], "parts": [parts]}
    )


class _TextBatch:
    """A deserialized ``Lot``. Each n-gram is indexed by the position of its last word."""

    def __init__(self, lot: Lot):
        schema, metadata, hash_deltas, shapes, word_ids = lot.parts
        self.facts = pa.ipc.read_record_batch(
            metadata, pa.ipc.read_schema(pa.py_buffer(schema))
        )
        self._hashes = unpack(hash_deltas).cumsum()
        self._numbers = unpack(word_ids)
        # A word's key is its hash, with its shape in the lowest bits.
        self._vocabulary = (self._hashes & ~_SHAPE_BITS | unpack(shapes)).view(
            np.uint64
        )
        self.words = self._vocabulary[self._numbers]
        self.sizes = self.facts["n_words"].to_numpy()
        self.bounds = np.append(0, self.sizes.cumsum())
        self.in_prose = (
            self.facts["is_prose"].to_numpy(zero_copy_only=False).repeat(self.sizes)
        )
        self.openings = self.bounds[:-1][self.sizes > 0]
        self._grams = {1: self.words}

    def words_of(self, text_mask: np.ndarray) -> HashedWords:
        """Return the hashed words of every text, leaving texts outside ``text_mask`` empty."""
        hashes = self._hashes[self._numbers[text_mask.repeat(self.sizes)]].view(
            np.uint64
        )
        return HashedWords(hashes, np.append(0, (self.sizes * text_mask).cumsum()))

    def before(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one position, filling with 0 at the start of each text."""
        lagged = np.roll(values, 1)
        lagged[self.openings] = 0
        return lagged

    def grams(self, size: int) -> np.ndarray:
        """Return the n-gram key at each position. Key 0 represents start-of-text padding."""
        if size not in self._grams:
            keys = self._grams[size] = self.before(self.grams(size - 1))
            for start in range(0, len(keys), _WORDS_PER_SLICE):
                part = slice(start, start + _WORDS_PER_SLICE)
                np.add(mix64(keys[part]), self.words[part], out=keys[part])
        return self._grams[size]

    def numbers(self, size: int) -> np.ndarray:
        """Return the dense rank of the n-gram at each position; rank 0 is reserved for padding."""
        if size == 1:
            return (group_equal_keys(self._vocabulary)[1] + 1)[self._numbers]
        return group_equal_keys(self.grams(size))[1] + 1

    def among_first(self, num_words: int) -> np.ndarray:
        """Return a mask of the first ``num_words`` words of each text."""
        mask = np.zeros(len(self.words), bool)
        for offset in range(num_words):
            mask[self.bounds[:-1][self.sizes > offset] + offset] = True
        return mask


def _bucket_by_discount(counts: np.ndarray) -> list[np.ndarray]:
    """Return masks for counts of 1, 2 and 3+, followed by each count's excess over 3."""
    return [counts == 1, counts == 2, counts > 2, np.maximum(counts - 3, 0)]


def _count_ngrams(
    order: int, size: int, lot: Lot, lowest: int, highest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's partial count for each n-gram, plus successor counts by discount bucket."""
    texts = _TextBatch(lot)
    ngrams = texts.grams(size)
    positions = np.flatnonzero((ngrams >= lowest) & (ngrams <= highest))
    selected_keys = np.append(np.uint64(0), ngrams[positions])
    first_idx, ngram_ids = group_equal_keys(selected_keys)
    keys = selected_keys[first_idx]
    ngram_ids = ngram_ids[1:]
    if size == order:
        return (
            keys,
            np.bincount(ngram_ids[texts.in_prose[positions]], minlength=len(keys))[
                None
            ],
        )
    higher_order = lot.totals(size + 1)
    counts = np.zeros(len(ngrams) + 1, np.int64)
    counts[find_first_indices(texts.grams(size + 1))] = (
        higher_order.values[0] * higher_order.leads
    )[1:]
    left_extension_counts = counts[positions]
    start_counts = counts[texts.openings]
    # Lower orders use continuation counts (distinct preceding words), except at a text's start.
    increments = np.where(
        texts.among_first(size - 1)[positions],
        left_extension_counts,
        left_extension_counts > 0,
    )
    # The context of a text's first word is the padding, not the end of the previous text.
    counts[texts.openings] = 0
    successor_counts = np.append(start_counts, counts[positions + 1])
    context_ids = np.append(np.zeros_like(start_counts), ngram_ids)
    successor_buckets = (
        np.bincount(context_ids, bucket, len(keys))
        for bucket in _bucket_by_discount(successor_counts)
    )
    return keys, np.array(
        [np.bincount(ngram_ids, increments, len(keys)), *successor_buckets], np.int64
    )


def _compute_count_of_counts(
    size: int, keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Count n-grams seen 1 to 4 times; for unigrams, append totals by discount bucket and shape."""
    count_of_counts = np.bincount(np.minimum(counts, 5), minlength=5)[1:5]
    if size > 1:
        return count_of_counts
    shape_counts = np.bincount(
        keys[counts > 0].view(np.int64) & _SHAPE_BITS, minlength=_SHAPE_BITS + 1
    )
    return np.concatenate(
        [
            count_of_counts,
            [bucket.sum() for bucket in _bucket_by_discount(counts)],
            shape_counts,
        ]
    )


def _discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 1, 2 and 3+; fall back to half the count on sparse data."""
    counts = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        base_discount = count_of_counts[0] / (
            count_of_counts[0] + 2 * count_of_counts[1]
        )
        estimate = counts - (counts + 1) * base_discount * (
            count_of_counts[1:] / count_of_counts[:-1]
        )
    return np.where((estimate > 0) & (estimate < counts), estimate, counts / 2)


class _LeaveOneOutScorer:
    """Computes word probabilities for each text in a batch from the counts of all other texts."""

    def __init__(self, lot: Lot, texts: _TextBatch, order: int):
        sizes = range(1, order + 1)
        self._texts, self._order = texts, order
        self._text = owners(texts.bounds)
        self._opens_text = {size: texts.among_first(size - 1) for size in sizes}
        self._numbers = {size: texts.numbers(size) for size in sizes}
        self._contexts = {
            size: texts.before(self._numbers[size - 1]) for size in sizes[1:]
        }
        self._contexts[1] = np.broadcast_to(0, len(self._text))
        totals = {size: lot.totals(size) for size in sizes}
        self._counts = {size: totals[size].values[0] for size in sizes}
        self._shapes = totals[1].census[8:]
        self._discounts = {}
        self._total = {}
        self._spare = {}
        for size in sizes:
            successor_buckets = (
                totals[size - 1].values[1:] if size > 1 else totals[1].census[4:8, None]
            )
            discounts = _discounts(totals[size].census[:4])
            self._discounts[size] = np.append(0.0, discounts.astype(np.float32))
            self._total[size] = sum(map(np.multiply, (1, 2, 3, 1), successor_buckets))
            self._spare[size] = sum(
                map(np.multiply, discounts, successor_buckets)
            ).astype(np.float32)

    def _groups(
        self, positions: np.ndarray, ngram_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return group_equal_keys(
            self._text[positions] * (ngram_ids.max(initial=0) + 1) + ngram_ids
        )

    def _spelling_probabilities(
        self, positions: np.ndarray, is_unique_to_text: np.ndarray
    ) -> np.ndarray:
        text_idx = self._text[positions]
        shapes = self._texts.words[positions].view(np.int64) & _SHAPE_BITS
        text_idx = text_idx - text_idx[:1]
        group_ids = text_idx * (_SHAPE_BITS + 1) + shapes
        shape_counts = (
            self._shapes[shapes] - np.bincount(group_ids, is_unique_to_text)[group_ids]
        )
        vocabulary_size = (
            self._shapes.sum() - np.bincount(text_idx, is_unique_to_text)[text_idx]
        )
        return (
            (shape_counts + 1 / (_SHAPE_BITS + 1))
            / (vocabulary_size + 1)
            / _OOV_VOCABULARY_SIZE
        )

    def _probabilities(
        self, size: int, positions: np.ndarray, increments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram and unigram probabilities, given each position's count contribution."""
        first_idx, group_ids = self._groups(positions, self._numbers[size][positions])
        positions = positions[first_idx]
        held_out_count = np.bincount(group_ids, increments).astype(np.int64)
        count = self._counts[size][self._numbers[size][positions]] - held_out_count
        is_unique_to_text = (held_out_count > 0) & (count == 0)
        if size == 1:
            backoff_prob = self._spelling_probabilities(positions, is_unique_to_text)
        else:
            lower_order_increments = np.where(
                self._opens_text[size - 1][positions], held_out_count, is_unique_to_text
            )
            backoff_prob, unigram_prob = self._probabilities(
                size - 1, positions, lower_order_increments
            )

        discount = self._discounts[size][np.minimum(count, 3)]
        held_out_discount = (
            self._discounts[size][np.minimum(count + held_out_count, 3)] - discount
        )
        context_ids = self._contexts[size][positions]
        context_groups = (
            self._groups(positions, context_ids)[1]
            if size > 1
            else self._text[positions]
        )
        total = (
            self._total[size][context_ids]
            - np.bincount(context_groups, held_out_count)[context_groups]
        )
        backoff_mass = (
            self._spare[size][context_ids]
            - np.bincount(context_groups, held_out_discount)[context_groups]
        )
        smoothed_count = count - discount + backoff_mass * backoff_prob
        ngram_prob = np.where(
            total > 0, smoothed_count / np.maximum(total, 1), backoff_prob
        )[group_ids]
        return ngram_prob, ngram_prob if size == 1 else unigram_prob[group_ids]

    def log_probabilities(self, start: int, end: int) -> list[np.ndarray]:
        """Return the ``_SCORE_COLUMNS`` values for the texts in ``[start, end)``."""
        positions = np.arange(self._texts.bounds[start], self._texts.bounds[end])
        probabilities = self._probabilities(
            self._order, positions, self._texts.in_prose[positions]
        )
        return [
            np.bincount(self._text[positions] - start, np.log(p), end - start)
            for p in probabilities
        ]


# Adds columns to a batch's scored texts; the callback fetches the words of texts selected by mask.
Postprocessor = Callable[[pa.Table, Callable[[np.ndarray], HashedWords]], pa.Table]


def _score_batch(order: int, postprocess: Postprocessor, lot: Lot) -> pa.Table:
    texts = _TextBatch(lot)
    scorer = _LeaveOneOutScorer(lot, texts, order)
    scored = pa.table(texts.facts)
    slice_bounds = [
        *np.flatnonzero(is_run_start(texts.bounds[:-1] // _WORDS_PER_SLICE)),
        len(scored),
    ]
    scores = np.hstack(
        [scorer.log_probabilities(*text_range) for text_range in pairwise(slice_bounds)]
    )
    for name, values in zip(_SCORE_COLUMNS, scores):
        scored = scored.append_column(name, pa.array(values, pa.float64()))
    return postprocess(scored, texts.words_of)


def score_leave_one_out(
    texts: DataFrame,
    text_bytes: int,
    order: int,
    extract_metadata: Callable[[pa.RecordBatch, TokenizedTexts], pa.RecordBatch],
    metadata_schema: str,
    postprocess: Postprocessor,
    postprocess_schema: str,
) -> DataFrame:
    """Count n-grams in the prose rows of (``model``, ``text``) and checkpoint every row's scores.

    ``extract_metadata`` returns the ``metadata_schema`` columns for a chunk, which must include
    ``n_words`` and ``is_prose``. ``log_probability`` and ``unigram_log_probability`` are appended,
    then ``postprocess`` adds the ``postprocess_schema`` columns. Non-prose texts do not contribute
    to any count. ``text_bytes`` is only used to size the tasks.
    """
    check_order(order)
    spark = texts.sparkSession
    words_per_batch = min(_WORDS_PER_BATCH, max(max_broadcast_entries(spark), 1))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_id, buffer, buffer_size = None, [], 0
        for chunk in iter_chunks(batches, words_per_batch):
            model_ids = chunk["model"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start(model_ids)), len(chunk)]
            ):
                if buffer and (
                    model_ids[start] != model_id or buffer_size >= words_per_batch
                ):
                    yield _pack_batch(model_id, buffer)
                    buffer, buffer_size = [], 0
                model_id = int(model_ids[start])
                model_rows = chunk.slice(start, end - start)
                words = TokenizedTexts(model_rows["text"])
                buffer.append(
                    _Chunk(
                        extract_metadata(model_rows, words),
                        words.hashes,
                        _shapes(words),
                    )
                )
                buffer_size += len(words.hashes) + buffer[-1].facts.nbytes // 8
        if buffer:
            yield _pack_batch(model_id, buffer)

    target_parallelism = min(
        text_bytes / _MIN_BUCKET_BYTES, 2 * spark.sparkContext.defaultParallelism
    )
    num_buckets = math.ceil(max(text_bytes / _MAX_BUCKET_BYTES, target_parallelism, 1))
    packed_batches = texts.sortWithinPartitions("model").mapInArrow(
        pack_partition, LOT_SCHEMA
    )
    with saved_lots(packed_batches, num_buckets, words_per_batch) as batch_store:
        for size in range(order, 0, -1):
            num_passes = {1: _WORD_TURNS, order: _LONGEST_TURNS}.get(
                size, _MIDDLE_TURNS
            )
            batch_store.add_up(
                size,
                partial(_count_ngrams, order, size),
                partial(_compute_count_of_counts, size),
                num_passes,
            )
        output_schema = ", ".join(
            [
                metadata_schema,
                *(f"{name} double" for name in _SCORE_COLUMNS),
                postprocess_schema,
            ]
        )
        return checkpoint_to_storage(
            batch_store.apply(partial(_score_batch, order, postprocess), output_schema)
        )
