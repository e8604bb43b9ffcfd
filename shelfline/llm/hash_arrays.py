"""Store model tables as sorted hash arrays and score texts against tables of any size."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, octet_length, pmod, xxhash64

from shelfline.llm.tasks import MAX_BROADCAST_BYTES, iter_chunks
from shelfline.llm.texts import distinct, mix64
from shelfline.operators.joins import lookup

MAX_BROADCAST_ENTRIES_SETTING = "spark.shelfline.llm.maxBroadcastEntries"

_BYTES_PER_ENTRY = 16
_ENTRIES_PER_COPY = 100_000
_BLOCK_BYTES = 8 * 2**20
_ROW_OVERHEAD_BYTES = 32


class SortedHashArray(NamedTuple):
    """A read-only map from 64-bit keys to floats, using at most 16 bytes per entry.

    Hashes are uniformly distributed, so their leading bits serve as a bucket index. ``directory``
    holds each bucket's start offset, from which a lookup typically probes one or two more entries.
    """

    hashes: np.ndarray
    values: np.ndarray
    directory: np.ndarray
    shift: int

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Self:
        return cls.from_arrow(pa.table({"key": keys, "value": values}))

    @classmethod
    def from_arrow(cls, entries: pa.Table) -> Self:
        """Build the map from ``key`` and ``value`` columns, with at most two copies in memory."""
        # Append the maximum hash as a sentinel so that lookups stay in bounds.
        hashes = np.full(len(entries) + 1, 2**64 - 1, np.uint64)
        values = np.zeros(len(hashes), np.float32)
        for start in range(0, len(entries), _ENTRIES_PER_COPY):
            batch_slice = slice(start, min(start + _ENTRIES_PER_COPY, len(entries)))
            hashes[batch_slice] = mix64(entries["key"][batch_slice].to_numpy())
            values[batch_slice] = entries["value"][batch_slice].to_numpy()
        del entries
        values = values[hashes.argsort()]
        hashes.sort()
        prefix_bits = max(len(hashes).bit_length() - 1, 1)
        directory = hashes.searchsorted(
            np.arange(2**prefix_bits, dtype=np.uint64) << (64 - prefix_bits)
        )
        return cls(hashes, values, directory.astype(np.int32), 64 - prefix_bits)

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        key_hashes = mix64(keys)
        positions = self.directory[(key_hashes >> self.shift).view(np.int64)].astype(
            np.intp
        )
        pending = np.flatnonzero(self.hashes[positions] < key_hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.hashes[positions[pending]] < key_hashes[pending]]
        return np.where(
            self.hashes[positions] == key_hashes,
            self.values[positions],
            np.float32(default),
        )


class _BroadcastTier:
    """The broadcast tier of a split table. Returns NaN for both rare and absent keys."""

    def __init__(self, common: SortedHashArray):
        self._common = common

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        return self._common.get(keys, np.nan)


class _TieredLookup:
    """A two-tier lookup table that records requested keys missing from the ``common`` tier."""

    def __init__(self, common: SortedHashArray, rare: SortedHashArray | None = None):
        self._common, self._rare = common, rare
        self.missed: list[np.ndarray] = [np.empty(0, np.int64)]

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        values = self._common.get(keys, np.nan)
        is_missing = np.isnan(values)
        self.missed.append(distinct(keys[is_missing].view(np.int64)))
        values[is_missing] = (
            self._rare.get(keys[is_missing], default) if self._rare else default
        )
        return values


ChunkScorer = Callable[[pa.RecordBatch, SortedHashArray], pa.RecordBatch]
BlockScorer = Callable[[pa.Table, SortedHashArray], pa.Table]


def max_broadcast_entries(spark: SparkSession) -> int:
    """Return the maximum number of model entries that may be broadcast to a task."""
    default_limit = MAX_BROADCAST_BYTES // _BYTES_PER_ENTRY
    return int(spark.conf.get(MAX_BROADCAST_ENTRIES_SETTING, str(default_limit)))


def _compute_broadcast_threshold(entries: DataFrame) -> int:
    """Return the minimum ``uses`` for an entry to be broadcast, or 0 if the whole table fits."""
    capacity = max_broadcast_entries(entries.sparkSession)
    histogram = entries.groupBy(length(F.bin("uses"))).count().collect()
    for bit_length, count in sorted(histogram, reverse=True):
        if (capacity := capacity - count) < 0:
            return 2**bit_length
    return 0


class ModelTable:
    """Scores rows against the saved ``key, value, uses`` entries of a model of any size.

    The most frequently used entries, up to ``spark.shelfline.llm.maxBroadcastEntries`` (8 million,
    128 MB), are broadcast. If there are more, ``is_split`` is true and the rest stay distributed.
    """

    def __init__(self, entries: DataFrame):
        min_uses = _compute_broadcast_threshold(entries)
        is_common = col("uses") >= min_uses
        common = SortedHashArray.from_arrow(
            entries.filter(is_common).drop("uses").toArrow()
        )
        self._common = entries.sparkSession.sparkContext.broadcast(tuple(common))
        self._rare = entries.filter(~is_common).drop("uses")
        self.is_split = min_uses > 0

    def score_in_place(
        self, texts: DataFrame, scorer: ChunkScorer, schema: str
    ) -> DataFrame:
        """Score text chunks without a shuffle. A split table returns NaN for non-broadcast keys."""
        common, is_split = self._common, self.is_split

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            table = SortedHashArray(*common.value)
            for chunk in iter_chunks(batches):
                yield scorer(chunk, _BroadcastTier(table) if is_split else table)

        return texts.mapInArrow(score_partition, schema)

    def score_in_blocks(
        self, df: DataFrame, row_bytes: Column, scorer: BlockScorer, schema: str
    ) -> DataFrame:
        """Shuffle rows into blocks of bounded size and score each with the rare entries it needs.

        The keys that ``scorer`` looks up must not depend on the results of earlier lookups.
        """
        common = self._common

        def find_missing_keys(group_key: tuple, block: pa.Table) -> pa.Table:
            table = _TieredLookup(SortedHashArray(*common.value))
            scorer(block.drop_columns("block"), table)
            keys = distinct(np.concatenate(table.missed))
            return pa.table({"block": pa.repeat(group_key[0], len(keys)), "key": keys})

        def score_block(block: pa.Table, rare_entries: pa.Table) -> pa.Table:
            table = _TieredLookup(
                SortedHashArray(*common.value), SortedHashArray.from_arrow(rare_entries)
            )
            return scorer(block.drop_columns("block"), table)

        total_bytes = df.select(F.sum(row_bytes + _ROW_OVERHEAD_BYTES)).first()[0] or 1
        block_id = pmod(
            xxhash64(*df.columns), lit(math.ceil(total_bytes / _BLOCK_BYTES))
        )
        blocks = df.withColumn("block", block_id).groupBy("block")
        missing_keys = blocks.applyInArrow(find_missing_keys, "block long, key long")
        rare_entries = lookup(missing_keys, self._rare, "key", "inner")
        return blocks.cogroup(rare_entries.groupBy("block")).applyInArrow(
            score_block, schema
        )


def score_texts(
    texts: DataFrame, entries: DataFrame, scorer: ChunkScorer, schema: str
) -> DataFrame:
    """Score text chunks against all entries, shuffling the texts only if the table is split."""

    def score_block(block: pa.Table, table: SortedHashArray) -> pa.Table:
        return pa.Table.from_batches(
            scorer(chunk, table) for chunk in iter_chunks(block.to_batches())
        )

    model = ModelTable(entries)
    if model.is_split:
        return model.score_in_blocks(texts, octet_length("text"), score_block, schema)
    return model.score_in_place(texts, scorer, schema)
