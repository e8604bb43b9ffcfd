"""Kneser-Ney n-gram models, trained in Spark and scored from sorted hash arrays.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

Symbols are integers from 2 to 65,534, and 1 pads the start of a text. An n-gram of up to four
symbols is packed into one integer with the last symbol in the low bits, so masking drops the oldest
symbol and shifting right gives the context. One table stores many models, keyed by a 64-bit hash:

    ngram ^ model        the n-gram's discounted probability given its context
    ~(context ^ model)   the context's backoff weight
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    expr,
    inline,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
)

from shelfline.llm.hash_arrays import SortedHashArray
from shelfline.llm.tasks import checkpoint_to_storage
from shelfline.llm.texts import is_run_start
from shelfline.operators.joins import lookup, union_by_name

MAX_ORDER = 4
FIRST_SYMBOL, LAST_SYMBOL = 2, 0xFFFE
COUNTS_SCHEMA = "model long, key long, count long"

_BITS_PER_SYMBOL = 16
_PADDING = 1
_TALLY_ENTRIES = 2_000_000
_COUNT_BATCH_ROWS = 100_000


def check_order(order: int) -> None:
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}, not {order}")


def _suffix_mask(order: int) -> int:
    return 2 ** (_BITS_PER_SYMBOL * order) - 1


def pack_ngrams(symbols: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Pack the n-gram ending at each symbol. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    ngrams = np.zeros((len(symbols), MAX_ORDER), "<u2")
    for lag in range(order):
        ngrams[lag:, lag] = symbols[: max(len(symbols) - lag, 0)]
        for position in range(lag):
            ngrams[offsets[:-1][np.diff(offsets) > position] + position, lag] = _PADDING
    return ngrams.view("<u8").ravel()


def preaggregate_counts(
    parts: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Count ``(model, keys)`` map-side in bounded memory, before Spark's final aggregation."""
    buffer, n_entries = defaultdict(list), 0
    for model, keys in parts:
        buffer[model].append(np.unique(keys.view(np.int64), return_counts=True))
        n_entries += len(buffer[model][-1][0])
        if n_entries > _TALLY_ENTRIES:
            yield from _merged(buffer)
            buffer, n_entries = defaultdict(list), 0
    yield from _merged(buffer)


def _merged(
    buffer: dict[int, list[tuple[np.ndarray, np.ndarray]]],
) -> Iterator[pa.RecordBatch]:
    for model, partial_counts in buffer.items():
        keys, counts = map(np.concatenate, zip(*partial_counts))
        sort_indices = keys.argsort(kind="stable")
        run_starts = np.flatnonzero(is_run_start(keys[sort_indices]))
        columns = {
            "model": np.full(len(run_starts), model, np.int64),
            "key": keys[sort_indices[run_starts]],
            "count": np.add.reduceat(counts[sort_indices], run_starts),
        }
        yield from pa.table(columns).to_batches(_COUNT_BATCH_ROWS)


def add_up(partial_counts: DataFrame) -> DataFrame:
    """Sum ``count`` by ``model`` and ``key``, and checkpoint the result."""
    return checkpoint_to_storage(
        partial_counts.groupBy("model", "key").agg(F.sum("count").alias("count"))
    )


def _count_continuations(higher_order_counts: DataFrame, order: int) -> DataFrame:
    """Count each n-gram's distinct preceding symbols; start-padded n-grams keep their raw count."""
    is_padded = shiftrightunsigned("key", _BITS_PER_SYMBOL * (order - 1)) == _PADDING
    ngrams = higher_order_counts.groupBy(
        "model", col("key").bitwiseAND(_suffix_mask(order)).alias("key")
    )
    counts = ngrams.agg(F.sum("count").alias("seen"), F.count("*").alias("preceded"))
    count = when(is_padded, col("seen")).otherwise(col("preceded"))
    return counts.select("model", "key", count.alias("count"))


def estimate_discounts(modified: bool) -> Column:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    count_of_counts = {count: count_if(col("count") == count) for count in range(1, 5)}
    base_discount = try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )

    def compute_discount(count: int) -> Column:
        estimate = count - (count + 1) * base_discount * try_divide(
            count_of_counts[count + 1], count_of_counts[count]
        )
        return when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)

    return array(*(compute_discount(count if modified else 1) for count in (1, 2, 3)))


def estimate_models(counts: DataFrame, order: int, *, modified: bool) -> DataFrame:
    """Estimate interpolated models (``key, value, uses``) from checkpointed highest-order counts.

    A ``modified`` model has three discounts per order; a standard model has one. If there are too
    few n-grams to estimate a discount, it defaults to half the count.
    """
    counts_by_order = {order: counts}
    for lower_order in range(order - 1, 0, -1):
        counts_by_order[lower_order] = checkpoint_to_storage(
            _count_continuations(counts_by_order[lower_order + 1], lower_order)
        )
    ngrams = union_by_name(
        df.withColumn("order", lit(n)) for n, df in counts_by_order.items()
    )
    discounts_agg = estimate_discounts(modified).alias("discounts")
    discounts = checkpoint_to_storage(
        ngrams.groupBy("model", "order").agg(discounts_agg)
    )
    discounted = lookup(ngrams, discounts, ["model", "order"], "inner").select(
        "model",
        "key",
        "count",
        shiftrightunsigned("key", _BITS_PER_SYMBOL).alias("context"),
        element_at("discounts", least("count", lit(3)).cast("int")).alias("discount"),
    )

    # A context has at most one row per symbol, which bounds the window partition size.
    context_window = Window.partitionBy("model", "context")
    context_total = F.sum("count").over(context_window)
    ngram_key = expr("key ^ model")
    context_key = expr("~(context ^ model)")
    ngram_entry = _build_entry(
        ngram_key, expr("count - discount") / context_total, col("count")
    )
    backoff_entry = _build_entry(
        context_key,
        F.sum("discount").over(context_window) / context_total,
        context_total,
    )
    is_first_in_context = col("key") == F.min("key").over(context_window)
    entries = when(is_first_in_context, array(ngram_entry, backoff_entry)).otherwise(
        array(ngram_entry)
    )
    return discounted.select(entries.alias("entries")).select(inline("entries"))


def _build_entry(key: Column, value: Column, usage_count: Column) -> Column:
    return struct(
        key.alias("key"), value.cast("float").alias("value"), usage_count.alias("uses")
    )


def log_probabilities(
    table: SortedHashArray, model_hashes: np.ndarray, ngrams: np.ndarray, order: int
) -> np.ndarray:
    """Return the natural log probability of each n-gram's last symbol given its context.

    ``model_hashes`` contains one model hash per n-gram, or a single hash for all of them.
    """
    model_hashes = model_hashes.view(np.uint64)
    probability = np.full(len(ngrams), 1 / (LAST_SYMBOL - FIRST_SYMBOL + 1))
    for n in range(1, order + 1):
        suffixes = ngrams & np.uint64(_suffix_mask(n))
        probability *= table.get(~((suffixes >> _BITS_PER_SYMBOL) ^ model_hashes), 1.0)
        probability += table.get(suffixes ^ model_hashes, 0.0)
    return np.log(probability)
