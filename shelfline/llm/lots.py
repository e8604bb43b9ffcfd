"""Corpus-wide aggregation over persisted batches of texts ("lots"), without shuffling the lots.

Keys are range-partitioned into shards. Each lot sends its distinct keys once, in sorted order, so a
hot key causes no skew. Each shard responds with the totals in the same order, omitting the keys.
Lots and responses are stored in one bucketed table, so they can be regrouped without a shuffle.
"""

import math
import struct
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from shelfline.llm.tasks import shuffle_cleanup_scope
from shelfline.llm.texts import is_run_start
from shelfline.sources.scratch import temporary_folder

LOT_SCHEMA = "model long, terms long, parts array<binary>"

_ROW_SCHEMA = f"lot long, step long, shard long, {LOT_SCHEMA}"
_CONTENT = 0
_HEADER = "<IB"
_COUNTS_HEADER = "<BII"
_NIBBLE_MAX = 15
_LOTS_PER_SHARD = 2


def pack(values: np.ndarray) -> bytes:
    """Compress integers as byte planes, low byte first, so small values take only a few bits."""
    values = np.ascontiguousarray(values, "<u8").ravel()
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(
        values.view(np.uint8).reshape(-1, 8)[:, :width].T
    ).tobytes()
    return struct.pack(_HEADER, len(values), width) + pa.compress(
        planes, "zstd", asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    size, width = struct.unpack_from(_HEADER, packed)
    planes = pa.decompress(
        packed[struct.calcsize(_HEADER) :], size * width, "zstd", asbytes=True
    )
    values = np.zeros((size, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(width, size)
    ):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def pack_counts(counts: np.ndarray) -> bytes:
    """Compress a matrix of mostly small counts as nibbles, storing overflow values separately."""
    flat = counts.ravel()
    nibbles = np.zeros(counts.size + counts.size % 2, np.uint8)
    np.minimum(flat, _NIBBLE_MAX, out=nibbles[: len(flat)], casting="unsafe")
    compressed = pa.compress(nibbles[::2] * 16 + nibbles[1::2], "zstd", asbytes=True)
    overflow = pack(flat[np.flatnonzero(nibbles == _NIBBLE_MAX)])
    return (
        struct.pack(_COUNTS_HEADER, *counts.shape, len(compressed))
        + compressed
        + overflow
    )


def unpack_counts(packed: bytes) -> np.ndarray:
    num_rows, num_columns, length = struct.unpack_from(_COUNTS_HEADER, packed)
    body = packed[struct.calcsize(_COUNTS_HEADER) :]
    size = num_rows * num_columns
    pairs = np.frombuffer(
        pa.decompress(body[:length], (size + 1) // 2, "zstd", True), np.uint8
    )
    nibbles = np.empty(2 * len(pairs), np.uint8)
    nibbles[::2], nibbles[1::2] = pairs >> 4, pairs & _NIBBLE_MAX
    counts = nibbles[:size].astype(np.int64)
    counts[np.flatnonzero(nibbles == _NIBBLE_MAX)] = unpack(body[length:])
    return counts.reshape(num_rows, num_columns)


def _argsort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys as unsigned, and a mask of where each key's run starts.

    Packing a key's high bits and its index into one integer and sorting those is several times
    faster than ``argsort``, and the resulting order needs little or no correction.
    """
    keys, index_bits = keys.view(np.uint64), len(keys).bit_length()
    order = keys - keys.min(initial=2**64 - 1)
    truncated_bits = max(int(order.max(initial=0)).bit_length() + index_bits - 64, 0)
    order >>= truncated_bits
    order <<= index_bits
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    is_first = is_run_start(order >> index_bits)
    order = np.bitwise_and(order, 2**index_bits - 1, out=order).view(np.int64)
    if truncated_bits:
        ties = np.flatnonzero(~is_first)
        if (keys[order[ties]] != keys[order[ties - 1]]).any():
            order = order[keys[order].argsort(kind="stable")]
            is_first = is_run_start(keys[order])
    return order, is_first


def find_first_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of each distinct key's first occurrence, in unsigned key order."""
    order, is_first = _argsort_keys(keys)
    return order.compress(is_first)


def group_equal_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as ``find_first_indices``, and the group id of each element."""
    order, is_first = _argsort_keys(keys)
    increments = is_first.astype(np.intp)
    group_ids = np.empty(len(keys), np.intp)
    increments[:1] = 0
    group_ids[order] = increments.cumsum(out=increments)
    return order.compress(is_first), group_ids


class Totals(NamedTuple):
    """Totals aggregated across all lots of a model.

    Attributes:
        values: One row per metric, and one column per key of this lot.
        leads: Per-key flag that is True in exactly one of the lots containing the key.
        census: Summary counts over all keys of the model, including those not in this lot.
    """

    values: np.ndarray
    leads: np.ndarray
    census: np.ndarray


class Lot:
    """The persisted ``parts`` of one lot, and the shard responses it has received."""

    def __init__(self, rows: pa.Table):
        content, *self._replies = rows.sort_by(
            [("step", "ascending"), ("shard", "ascending")]
        ).to_pylist()
        self.number = content["lot"]
        self.model = content["model"]
        self.parts = content["parts"]

    def totals(self, step: int) -> Totals:
        responses = [row for row in self._replies if row["step"] == step]
        values = np.hstack(
            [unpack_counts(r["parts"][0]) for r in responses if r["terms"]]
        )
        is_first = values[0] & 1 == 0
        values[0] >>= 1
        return Totals(values, is_first, sum(unpack(r["parts"][1]) for r in responses))


# Returns a lot's sorted, distinct unsigned keys and one row of values per metric. Only keys within
# the given inclusive bounds are required. Every lot must have at least one key.
Tally = Callable[[Lot, int, int], tuple[np.ndarray, np.ndarray]]
# Returns summary counts, additive across shards, from a shard's distinct keys and their totals for
# the first metric.
Census = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _shard_lower_bound(shard: int, num_shards: int) -> int:
    return shard * 2**64 // num_shards


def _to_arrow_table(rows: list[tuple]) -> pa.Table:
    names = "lot", "step", "shard", "model", "terms", "parts"
    types = [*[pa.int64()] * 5, pa.list_(pa.binary())]
    return pa.Table.from_pylist(
        [dict(zip(names, r)) for r in rows], pa.schema(zip(names, types))
    )


def answer(requests: DataFrame, summary_fn: Census) -> DataFrame:
    """Shuffle requests to their shards, sum the values by key, and return a response to each."""

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("lot")
        sizes = rows["terms"].to_numpy()
        parts = rows["parts"].to_pylist()
        keys = np.concatenate([unpack(deltas).cumsum() for deltas, _ in parts]).view(
            np.uint64
        )
        first_indices, group_ids = group_equal_keys(keys)
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[first_indices] = False
        groups, masks = (
            np.split(arr, sizes.cumsum()[:-1]) for arr in (group_ids, is_duplicate)
        )
        totals = np.zeros((1, 0), np.int64)
        for indices, (_, packed) in zip(groups, parts):
            if len(indices):
                values = unpack_counts(packed)
                if not totals.size:
                    totals = np.zeros((len(values), len(first_indices)), np.int64)
                for total, value in zip(totals, values):
                    np.add.at(total, indices, value)
        packed_summary = pack(summary_fn(keys[first_indices], totals[0]))
        responses = []
        for indices, duplicate_mask in zip(groups, masks):
            values = totals.take(indices, axis=1)
            # Store the duplicate flag in the first total's low bit. The two are highly correlated,
            # so this adds little to the compressed size.
            values[0] = 2 * values[0] + duplicate_mask
            responses.append([pack_counts(values), packed_summary])
        return rows.drop_columns("parts").append_column("parts", pa.array(responses))

    return requests.groupBy("model", "shard").applyInArrow(aggregate_shard, _ROW_SCHEMA)


class Lots:
    """A collection of lots stored in a bucketed table; see ``saved_lots``."""

    def __init__(
        self, table: DataFrame, name: str, num_buckets: int, terms_per_lot: int
    ):
        self._spark = table.sparkSession
        self._name = name
        self._buckets = num_buckets
        shards_needed = (F.sum("terms") / (_LOTS_PER_SHARD * terms_per_lot)).alias(
            "filled"
        )
        shard_counts = (
            table.rollup("model").agg(shards_needed).filter("filled > 1").collect()
        )
        self._shards = {
            model: math.ceil(num_shards) for model, num_shards in shard_counts
        }
        self._most_turns = self._shards.pop(None, 1)
        self._steps: list[int] = []

    def apply(self, func: Callable[[Lot], pa.Table], schema: str) -> DataFrame:
        return self._apply(func, schema, self._steps)

    def _apply(
        self, func: Callable[[Lot], pa.Table], schema: str, steps: Sequence[int]
    ) -> DataFrame:
        step_filter = col("step").isin(_CONTENT, *steps)
        lots = self._spark.table(self._name).filter(step_filter).groupBy("lot")
        return lots.applyInArrow(lambda rows: func(Lot(rows)), schema)

    def _requests(
        self, step: int, count_fn: Tally, turn: int, num_turns: int
    ) -> DataFrame:
        shards_by_model = self._shards

        def build_requests(lot: Lot) -> pa.Table:
            num_shards = shards_by_model.get(lot.model, 1)
            rows = []
            idx = (turn + lot.model) % num_turns
            if shards := range(
                num_shards * idx // num_turns, num_shards * (idx + 1) // num_turns
            ):
                min_keys = [_shard_lower_bound(shard, num_shards) for shard in shards]
                max_key = _shard_lower_bound(shards.stop, num_shards) - 1
                keys, values = count_fn(lot, min_keys[0], max_key)
                starts = keys.searchsorted(np.array(min_keys, np.uint64))
                bounds = pairwise(
                    [*starts, keys.searchsorted(np.uint64(max_key), "right")]
                )
                for shard, (start, end) in zip(shards, bounds):
                    deltas = np.diff(keys[start:end], prepend=np.uint64(0))
                    parts = [pack(deltas), pack_counts(values[:, start:end])]
                    rows.append(
                        (lot.number, step, shard, lot.model, len(deltas), parts)
                    )
            return _to_arrow_table(rows)

        return self._apply(build_requests, _ROW_SCHEMA, self._steps[-1:])

    def add_up(
        self, step: int, count_fn: Tally, summary_fn: Census, num_turns: int
    ) -> None:
        """Sum the lots' counts by model and key, and save them as the ``totals`` for ``step``.

        ``step`` must be positive. Shards are processed in up to ``num_turns`` rounds, so only a
        subset of the keys is on disk at a time. ``count_fn`` can read the previous step's totals.
        """
        num_turns = min(num_turns, self._most_turns)
        for turn in range(num_turns):
            responses = answer(
                self._requests(step, count_fn, turn, num_turns), summary_fn
            )
            with shuffle_cleanup_scope(self._spark):
                responses.repartition(self._buckets, "lot").write.insertInto(self._name)
        self._steps.append(step)


@contextmanager
def saved_lots(
    contents: DataFrame, num_buckets: int, terms_per_lot: int
) -> Iterator[Lots]:
    """Persist lots in a temporary bucketed table that is dropped when the context exits.

    Each row of ``contents`` is one lot in ``LOT_SCHEMA``, with about ``terms_per_lot`` terms.
    """
    spark = contents.sparkSession
    name = f"shelfline_lots_{uuid.uuid4().hex}"
    rows = contents.select(
        monotonically_increasing_id().alias("lot"),
        *(lit(_CONTENT).cast("long").alias(column) for column in ("step", "shard")),
        "*",
    )
    with temporary_folder(spark) as temp_dir:
        try:
            with shuffle_cleanup_scope(spark):
                rows.write.bucketBy(num_buckets, "lot").saveAsTable(
                    name, "parquet", path=temp_dir
                )
            yield Lots(spark.table(name), name, num_buckets, terms_per_lot)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
