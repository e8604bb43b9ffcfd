"""Batching, broadcast and checkpoint helpers that bound the memory and disk use of Python tasks."""

import pickle
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, lit, make_valid_utf8

from shelfline.session import spark_settings
from shelfline.sources.scratch import materialize

MAX_BROADCAST_BYTES = 128 * 2**20
MAX_BROADCAST_KEYS = 1_000_000

# NumPy needs a few dozen bytes per byte of text; a chunk of this size fits in the CPU cache.
_CHUNK_BYTES = 2**20
_ARROW_BATCH_BYTES = 4 * 2**20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitise_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as the operators expect."""
    return make_valid_utf8(coalesce(column, lit("")))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))


def select_text_rows(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns and sanitised ``text`` for a Python task, limiting Arrow batch size."""
    limit_arrow_batches(docs.sparkSession)
    return docs.select(*columns, sanitise_text("text").alias("text"))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


class _PickleByValueWrapper:
    """Unpickles to the wrapped object, even where that object's class is not installed."""

    def __init__(self, obj: object):
        self.packed = cloudpickle.dumps(obj)

    def __reduce__(self):
        return pickle.loads, (self.packed,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model after checking its size. Each Python worker unpickles it only once."""
    wrapper = _PickleByValueWrapper(model)
    if len(wrapper.packed) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a {type(model).__name__} of {len(wrapper.packed)} bytes is too large"
        )
    return spark.sparkContext.broadcast(wrapper)


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes a write's shuffle files as soon as it finishes."""
    return spark_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back.

    The checkpoint survives executor loss, so Spark can delete upstream shuffle files immediately.
    """
    with shuffle_cleanup_scope(df.sparkSession):
        return materialize(df)


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized join keys, unless they exceed ``MAX_BROADCAST_KEYS``."""
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df
