"""Quality rules: reject documents whose n-gram perplexity is an outlier for their language."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    percentile,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfline.llm.tasks import (
    broadcast_if_small,
    checkpoint_to_storage,
    select_text_rows,
)
from shelfline.llm.text_rules import TextCounts
from shelfline.llm.texts import HashedWords, TokenizedTexts, mix64
from shelfline.llm.word_model import score_leave_one_out
from shelfline.operators.joins import anti_join, semi_join, lookup

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FLAG_COLUMNS = ("base_failed", "is_prose")
# A text is memorised if its n-gram surprisal is below this fraction of its unigram surprisal.
_MEMORISED_SHARE = 0.5
_PASSAGE_WORDS, _MIN_HASHES = 8, 16
_HIGH_DUPLICATION_SHARE = 0.02


@dataclass(frozen=True)
class PerplexityRule:
    """Configuration for the language models and the accepted perplexity band.

    Each language's band surrounds the median log-perplexity of its deduplicated prose. Noise,
    markup and word lists score above the band; boilerplate scores below it. Near-duplicates lower
    each other's perplexity, so they are excluded from the quartiles and exempt from the lower
    bound, leaving deduplication to keep one of them. A text whose exact duplicates make up over 2%
    of its language's prose is also left for deduplication, and is exempt from both bounds. The band
    always extends below the 2nd percentile.

    Attributes:
        order: Words per n-gram.
        spreads: Distance from the median to each bound, as a multiple of the distance from the
            median to the corresponding quartile.
        min_margins: Minimum distances to the lower and upper bounds, as fractions of the median, so
            that a language with few or very similar documents still accepts ordinary prose.
    """

    order: int = 3
    spreads: float = 8.0
    min_margins: tuple[float, float] = (0.5, 0.75)


def _row_key() -> Column:
    """Hash the text and language to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64("text", xxhash64("lang")).alias("row_key")


def _deduplicate_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate texts within each language.

    Unique texts are not shuffled unless there are too many duplicate keys to broadcast.
    """
    duplicate_keys = (
        keys.groupBy("row_key").count().filter("count > 1").select("row_key")
    )
    duplicate_keys = broadcast_if_small(checkpoint_to_storage(duplicate_keys))
    deduplicated = semi_join(texts, duplicate_keys, "row_key").dropDuplicates(
        ["row_key"]
    )
    return anti_join(texts, duplicate_keys, "row_key").unionByName(deduplicated)


def _compute_passage_signatures(words: HashedWords) -> pa.ListArray:
    """Compute a MinHash signature over each text's word shingles, empty if it has no words."""
    shingles, _ = words.windows(_PASSAGE_WORDS)
    has_words = np.diff(words.bounds) > 0
    factors = mix64(np.arange(_MIN_HASHES, dtype=np.int64)) | 1
    minima = [
        np.minimum.reduceat(shingles * f, words.bounds[:-1][has_words]) for f in factors
    ]
    offsets = _MIN_HASHES * np.append(0, has_words.cumsum())
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.ravel(minima, "F").view(np.int64)
    )


def _with_passage_signatures(
    scored: pa.Table, get_words: Callable[[np.ndarray], HashedWords]
) -> pa.Table:
    """Add signatures for memorised prose only, since no other text can be a near-duplicate."""
    unigram_log_prob = scored["unigram_log_probability"].to_numpy()
    is_memorised = (
        scored["log_probability"].to_numpy() > _MEMORISED_SHARE * unigram_log_prob
    )
    candidate_words = get_words(is_memorised & scored["is_prose"].to_numpy())
    return scored.append_column(
        "passages", _compute_passage_signatures(candidate_words)
    )


def _score(docs: DataFrame, rule: PerplexityRule) -> DataFrame:
    """Count and score each distinct text once, then join the results back to all input rows."""
    texts = select_text_rows(
        docs, "doc_id", _row_key(), xxhash64("lang").alias("model")
    )
    keys = checkpoint_to_storage(
        texts.select("doc_id", "row_key", octet_length("text").alias("bytes"))
    )
    texts = _deduplicate_texts(texts.drop("doc_id"), keys)

    def compute_stats(batch: pa.RecordBatch, words: TokenizedTexts) -> pa.RecordBatch:
        counts = TextCounts(words)
        rows = batch.drop_columns("text")
        for name in (*_COUNT_COLUMNS, *_FLAG_COLUMNS):
            rows = rows.append_column(name, pa.array(getattr(counts, name)))
        return rows

    columns = [
        texts.drop("text").schema.toDDL(),
        *(f"{name} long" for name in _COUNT_COLUMNS),
        *(f"{name} boolean" for name in _FLAG_COLUMNS),
    ]
    num_bytes = keys.select(F.sum("bytes")).first()[0] or 0
    schema = ", ".join(columns)
    scored = score_leave_one_out(
        texts,
        num_bytes,
        rule.order,
        compute_stats,
        schema,
        _with_passage_signatures,
        "passages array<long>",
    )
    scored = checkpoint_to_storage(
        lookup(keys.drop("bytes"), scored, "row_key", "inner")
    )
    return scored.withColumn("entropy", -try_divide("log_probability", "n_words"))


def _deduplicate_prose(scored: DataFrame) -> DataFrame:
    columns = "model", "entropy", "passages"
    grouped = scored.filter("is_prose").groupBy("row_key")
    return grouped.agg(
        F.count("*").alias("copies"), *(first(col).alias(col) for col in columns)
    )


def _find_near_duplicates(prose: DataFrame) -> DataFrame:
    """Find distinct memorised texts that share a passage hash with another memorised text."""
    hashes = checkpoint_to_storage(
        prose.select("row_key", explode("passages").alias("passage"))
    )
    shared_hashes = hashes.groupBy("passage").count().filter("count > 1")
    near_duplicates = (
        semi_join(hashes, shared_hashes, "passage").select("row_key").distinct()
    )
    return near_duplicates.withColumn("near_copy", lit(True))


def _compute_perplexity_bands(prose: DataFrame, rule: PerplexityRule) -> DataFrame:
    """Compute each language's band from the quartiles of its prose, excluding near-duplicates.

    The quartiles are estimated from a histogram with a bin width of 0.01 nats.
    """
    bins = prose.groupBy("model", "near_copy", F.round("entropy", 2).alias("entropy"))
    histogram = bins.agg(F.count("*").alias("count"), F.sum("copies").alias("rows"))
    non_duplicate_entropy = when(isnull("near_copy"), F.col("entropy"))
    count = F.col("count")
    q1, median, q3 = (
        percentile(non_duplicate_entropy, q, count) for q in (0.25, 0.5, 0.75)
    )
    low_tail = percentile("entropy", _HIGH_DUPLICATION_SHARE, count)
    lower_margin, upper_margin = (
        greatest(rule.spreads * spread, margin * median)
        for spread, margin in zip((median - q1, q3 - median), rule.min_margins)
    )
    bounds = least(median - lower_margin, low_tail - 1).alias("lowest"), (
        median + upper_margin
    ).alias("highest")
    return checkpoint_to_storage(
        histogram.groupBy("model").agg(*bounds, F.sum("rows").alias("rows"))
    )


def _evaluate_documents(docs: DataFrame, rule: PerplexityRule) -> DataFrame:
    scored = _score(docs, rule)
    prose = _deduplicate_prose(scored)
    duplication_columns = "row_key", "copies", "near_copy"
    prose = lookup(prose, _find_near_duplicates(prose), "row_key")
    prose = checkpoint_to_storage(
        prose.select(*duplication_columns, "model", "entropy")
    )
    duplicates = prose.filter("copies > 1 OR near_copy").select(*duplication_columns)
    with_bands = lookup(
        lookup(scored, _compute_perplexity_bands(prose, rule), "model"),
        duplicates,
        "row_key",
    )
    is_highly_duplicated = F.col("copies") > greatest(
        _HIGH_DUPLICATION_SHARE * F.col("rows"), lit(1)
    )
    null_if_exempt = when(is_highly_duplicated, None)
    bounds = {
        "lowest": null_if_exempt.when(F.col("near_copy"), 0.0).otherwise(
            F.col("lowest")
        ),
        "highest": null_if_exempt.otherwise(F.col("highest")),
    }
    in_band = coalesce(
        F.col("entropy").between(F.col("lowest"), F.col("highest")), lit(True)
    )
    return with_bands.withColumns(bounds).select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & in_band).alias("kept"),
        exp("entropy").alias("perplexity"),
        exp("lowest").alias("min_perplexity"),
        exp("highest").alias("max_perplexity"),
        "row_key",
    )


def evaluate_quality(
    docs: DataFrame, rule: PerplexityRule = PerplexityRule()
) -> DataFrame:
    """Return the text counts, perplexity, accepted band and ``kept`` flag for each document.

    ``docs`` must have ``doc_id``, ``text`` and ``lang`` columns. Models and bands are fitted on all
    documents that ``text_rules`` classifies as prose. A document is ``kept`` if it passes the base
    rules and its perplexity is within its language's band, inclusive. Perplexity is leave-one-out:
    each document is scored against the counts of all other prose in its language.

    A null text is treated as empty: it fails the base rules and has no perplexity. A null language
    is treated as a separate language. A language with no prose, or only near-duplicates, has no
    band, so only the base rules apply. Duplicate texts are counted once but each gets a result row.
    Ids may be null, other columns are ignored, and empty input produces an empty result.
    """
    return _evaluate_documents(docs, rule).drop("row_key")


def drop_low_quality(
    docs: DataFrame, rule: PerplexityRule = PerplexityRule()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all their columns."""
    rejected_df = checkpoint_to_storage(
        _evaluate_documents(docs, rule)
        .filter(~F.col("kept"))
        .select("doc_id", "row_key")
    )
    keyed_df = docs.select("doc_id", _row_key(), struct("*").alias("row"))
    accepted_df = anti_join(
        keyed_df, broadcast_if_small(rejected_df), rejected_df.columns, nulls_match=True
    )
    return accepted_df.select("row.*")
