"""Build shingle sets (hashed word n-grams) from texts and count the shingles unique to each set."""

import hashlib
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shelfline.llm.tasks import iter_chunks
from shelfline.llm.texts import TokenizedTexts, distinct, is_run_start

# Number of shingles held in memory at once, on both the map and reduce sides of the shuffle.
_SHINGLES_AT_ONCE = 1_500_000
_MAX_SETS_PER_LOT = 2**15
_NO_HOLDER = -1


def build_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles. A text of 1 to ``size - 1`` words is one shingle."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    hashes, is_shingle = words.windows(size)
    is_shingle |= is_run_start(words.text)
    bounds = np.flatnonzero(is_shingle).searchsorted(words.bounds).tolist()
    hashes = hashes[is_shingle].view(np.int64)
    return [distinct(hashes[start:end]) for start, end in pairwise(bounds)]


def _compute_digest(shingles: np.ndarray) -> np.ndarray:
    """Return a set's 128-bit digest as two integers: ``set_key`` and ``set_check``."""
    return np.frombuffer(hashlib.sha1(shingles).digest(), np.int64, 2)


def describe_sets(df: DataFrame, size: int) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and the two halves of the shingle set's digest."""

    def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingle_sets = build_shingle_sets(chunk["text"], size)
            keys, checksums = np.array(
                [_compute_digest(shingles) for shingles in shingle_sets]
            ).T
            yield (
                chunk.drop_columns("text")
                .append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column("set_key", pa.array(keys))
                .append_column("set_check", pa.array(checksums))
            )

    base_schema = df.drop("text").schema.toDDL()
    return df.mapInArrow(
        describe_batches,
        f"{base_schema}, n_shingles long, set_key long, set_check long",
    )


def extract_shingles(text: Column | str, size: int) -> Column:
    """Return the shingle set of a non-null text as an array of hashes."""

    @arrow_udf("array<long>")
    def shingle(texts: pa.Array) -> pa.Array:
        return pa.array(build_shingle_sets(texts, size), pa.list_(pa.int64()))

    return shingle(text)


def _iter_lots(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[dict[int, np.ndarray]]:
    """Yield a task's shingle sets in bounded batches (lots), each deduplicated by ``set_key``."""
    lot, n_shingles = {}, 0
    for chunk in iter_chunks(batches):
        for shingles in build_shingle_sets(chunk["text"], size):
            lot[int(_compute_digest(shingles)[0])] = shingles
            n_shingles += len(shingles)
            if n_shingles >= _SHINGLES_AT_ONCE or len(lot) == _MAX_SETS_PER_LOT:
                yield lot
                lot, n_shingles = {}, 0
    if n_shingles:
        yield lot


def _partition_by_shard(lot: dict[int, np.ndarray], n_shards: int) -> pa.RecordBatch:
    """Pack a lot into one row per shard, with 32-bit shingle fingerprints in ``marks``.

    ``holders`` indexes into ``roster``, the lot's set keys, which only one row stores. A shingle shared
    by several sets in the lot is emitted once, however frequent it is, with ``_NO_HOLDER`` as its index.
    """
    set_keys = np.array(list(lot), np.int64)
    shingles = np.concatenate(list(lot.values()))
    set_indices = np.repeat(
        np.arange(len(lot), dtype=np.int16), [len(hashes) for hashes in lot.values()]
    )
    order = shingles.argsort()
    is_first = is_run_start(shingles[order])
    set_indices[order[~np.roll(is_first, -1)]] = _NO_HOLDER
    distinct_indices = np.sort(order[is_first])
    shard_ids = ((shingles[distinct_indices] >> 32) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    shard_order = shard_ids.argsort(kind="stable")
    distinct_indices = distinct_indices[shard_order]
    shard_ids = shard_ids[shard_order]
    starts = np.flatnonzero(is_run_start(shard_ids))
    offsets = np.append(starts, len(distinct_indices)).astype(np.int32)
    lot_id = _compute_digest(set_keys)[0]
    set_keys_per_row = [None] * len(starts)
    set_keys_per_row[lot_id % len(starts)] = set_keys
    return pa.record_batch(
        {
            "shard": shard_ids[starts].astype(np.int64),
            "lot": np.full(len(starts), lot_id),
            "roster": pa.array(set_keys_per_row, pa.list_(pa.int64())),
            "holders": pa.ListArray.from_arrays(offsets, set_indices[distinct_indices]),
            "marks": pa.ListArray.from_arrays(
                offsets, shingles[distinct_indices].astype(np.int32)
            ),
        }
    )


def _find_private_shingles(shard: pa.Table) -> pa.Table:
    """Return, for each lot, the set indices of the fingerprints that occur only once in the shard."""
    fingerprints, set_indices = (
        pc.list_flatten(shard[name]).to_numpy() for name in ("marks", "holders")
    )
    order = fingerprints.argsort()
    is_first = is_run_start(fingerprints[order])
    unique_indices = np.sort(order[is_first & np.roll(is_first, -1)])
    unique_indices = unique_indices[set_indices[unique_indices] != _NO_HOLDER]
    ends = pc.list_value_length(shard["marks"]).to_numpy().cumsum()
    offsets = np.append(0, unique_indices.searchsorted(ends)).astype(np.int32)
    set_indices_per_lot = pa.ListArray.from_arrays(offsets, set_indices[unique_indices])
    return shard.select(["lot", "roster"]).append_column("holders", set_indices_per_lot)


def _aggregate_private_counts(lot: pa.Table) -> pa.Table:
    set_keys = pc.list_flatten(lot["roster"].drop_null()[:1]).to_numpy()
    counts = np.bincount(
        pc.list_flatten(lot["holders"]).to_numpy(), minlength=len(set_keys)
    )
    return pa.table({"set_key": set_keys, "private": counts[: len(set_keys)]})


def count_private_shingles(df: DataFrame, size: int, total_shingles: int) -> DataFrame:
    """Return a lower bound on the number of shingles unique to each ``set_key``.

    This is the only step that shuffles every shingle, so each is truncated and packed into six
    bytes. Fingerprint collisions, or duplicates of a set in other lots, can only lower a count.
    """
    n_shards = max(math.ceil(total_shingles / _SHINGLES_AT_ONCE), 1)
    lot_schema = "lot long, roster array<long>, holders array<short>"
    sharded_df = df.select("text").mapInArrow(
        lambda batches: (
            _partition_by_shard(lot, n_shards) for lot in _iter_lots(batches, size)
        ),
        f"shard long, {lot_schema}, marks array<int>",
    )
    unique_df = sharded_df.groupBy("shard").applyInArrow(
        _find_private_shingles, lot_schema
    )
    counts_df = unique_df.groupBy("lot").applyInArrow(
        _aggregate_private_counts, "set_key long, private long"
    )
    return counts_df.groupBy("set_key").agg(F.max("private").alias("private"))
