"""Mix sources to target weights by hash-based sampling, using only DataFrame functions.

Each source meets its target with a number of full passes plus one partial pass, which samples the
documents whose hash is below a threshold. Thresholds are found by histogram refinement: sum sizes
by source and hash prefix, find the bucket that exhausts the budget, and subdivide only that bucket
by the next bits. Documents are never sorted, and only per-bucket sums of a skewed source are
shuffled. All budgets use the same hash, so a smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfline.llm.tasks import checkpoint_to_storage
from shelfline.llm.texts import WORD_PATTERN
from shelfline.operators.hot_keys import get_max_group_rows, compute_partition_count
from shelfline.operators.joins import lookup
from shelfline.operators.scans import SlicedScan

_HASH_BITS = 60
_BUCKET_BITS = 10


def word_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    spark = docs.sparkSession
    sources = checkpoint_to_storage(docs.select("source").distinct())
    scan = SlicedScan(
        compute_partition_count(spark, sources.count(), get_max_group_rows(spark))
    )
    keyed_df = sources.withColumns({"all": lit(True), "unnamed": isnull("source")})
    numbered_df = scan.number(keyed_df, ["all"], ["unnamed", "source"], "place")
    weight = get(lit(list(weights)), ((col("place") - 1) % len(weights)).cast("int"))
    return numbered_df.select("source", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_passes: int) -> Column:
    """Allocate the budget by weight, capping each source and redistributing the excess."""
    weight = col("weight")
    cap = max_passes * col("source_size")
    target, prev_capped = lit(0.0), None
    while True:
        is_capped = target >= cap
        num_capped, capped_size, uncapped_weight = sources.select(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (
            prev_capped is not None and num_capped <= prev_capped
        ):
            return least(target, cap.cast("double"))
        target = (budget - (capped_size or 0)) * weight / uncapped_weight
        prev_capped = num_capped


def _find_boundary_buckets(candidates: DataFrame, shift: int) -> DataFrame:
    """Find the bucket that exhausts the budget for each source and share.

    In the result, ``left`` is the budget remaining at the start of that bucket.
    """
    bucket = shiftright("draw", shift).alias("bucket")
    histogram = candidates.groupBy("source", "share", "left", bucket).agg(
        F.sum("size").alias("held"),
        F.min("draw").alias("first"),
        F.max("draw").alias("last"),
    )
    # Each window partition contains at most 1,024 buckets.
    running_total = F.sum("held").over(
        Window.partitionBy("source", "share").orderBy("bucket")
    )
    buckets = histogram.withColumn("left", col("left") - (running_total - col("held")))
    return checkpoint_to_storage(
        buckets.filter((col("left") >= 0) & (col("left") < col("held")))
    )


def _compute_hash_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the hash threshold per source and share whose sample size is closest to ``left``."""
    candidates = lookup(doc_sizes, budgets, "source", "inner", nulls_match=True)
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundary = _find_boundary_buckets(candidates, shift)
        if boundary.filter(col("first") < col("last")).isEmpty():
            break
        keys = ["source", "share", "bucket"]
        rows = candidates.drop("left").withColumn("bucket", shiftright("draw", shift))
        matched_df = lookup(
            rows, boundary.select(*keys, "left"), keys, "inner", nulls_match=True
        )
        candidates = checkpoint_to_storage(matched_df.drop("bucket"))
    include_last = (2 * col("left") >= col("held")).cast("long")
    return boundary.select(
        "source", "share", (col("first") + include_last).alias("threshold")
    )


class SourceMix:
    """A sampling plan that gives each ``source`` its weighted share of a size budget.

    Documents are never split, so a source misses its target by at most half a document. Sampling
    depends only on ``doc_id``, sizes and seed, never on row order or partitioning.

    A null source is treated as a separate source. Sources without a positive weight are excluded,
    and a source with multiple weights uses the largest. A null size counts as 0. Rows with the same
    id, or a null id, each contribute their size and are included or excluded together. Other
    columns are ignored, and empty input produces an empty mix.

    Args:
        weights: DataFrame with ``source`` and ``weight`` columns.
        size: Document size expression. Defaults to the word count of ``text``.
        shares: The budgets to plan for, as multiples of the total corpus size.
        max_passes: Maximum copies of any document. Budget that a source cannot fill is
            redistributed to the other sources.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        *,
        size: Column | None = None,
        shares: Sequence[float] = (1.0,),
        max_passes: int = 3,
        seed: int = 0,
    ):
        self._docs = docs
        self._shares = sorted({float(share) for share in shares})
        self._draw = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 64 - _HASH_BITS)
        size = (
            word_count("text") if size is None else coalesce(size, lit(0)).cast("long")
        )
        self._sized = checkpoint_to_storage(
            docs.select(
                "doc_id", "source", size.alias("size"), self._draw.alias("draw")
            )
        )
        targets = self._targets(weights, max_passes)
        doc_sizes = self._sized.drop("doc_id")
        thresholds = _compute_hash_thresholds(
            doc_sizes, targets.select("source", "share", "left")
        )
        plan = lookup(
            targets.drop("left"), thresholds, ["source", "share"], nulls_match=True
        )
        self.plan = checkpoint_to_storage(plan.fillna({"threshold": 0}))

    def _targets(self, weights: DataFrame, max_passes: int) -> DataFrame:
        source_sizes = self._sized.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        max_weights = weights.groupBy("source").agg(
            F.max("weight").cast("double").alias("weight")
        )
        sources = lookup(source_sizes, max_weights, "source", nulls_match=True)
        sources = checkpoint_to_storage(
            sources.withColumn("weight", greatest("weight", lit(0.0)))
        )
        total_size = sources.select(F.sum("source_size")).first()[0] or 0
        budgets = [
            struct(
                lit(share).alias("share"),
                _allocate_budget(sources, share * total_size, max_passes).alias(
                    "target"
                ),
            )
            for share in self._shares
        ]
        targets = sources.select("source", "source_size", inline(array(*budgets)))
        passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
        remainder = col("target") - passes * col("source_size")
        return checkpoint_to_storage(
            targets.withColumns({"passes": passes, "left": remainder})
        )

    def _with_copies(self, df: DataFrame, share: float | None) -> DataFrame:
        share = self._shares[-1] if share is None else share
        if share not in self._shares:
            raise ValueError(
                f"the mix was planned for shares {self._shares}, not {share}"
            )
        plan = self.plan.filter(col("share") == share)
        copies = col("passes") + (col("draw") < col("threshold")).cast("long")
        return lookup(df, plan, "source", "inner", nulls_match=True).withColumn(
            "copies", copies
        )

    def takes(self, share: float | None = None) -> DataFrame:
        """Return each document's ``size``, ``copies`` and total sampled size (``taken``).

        ``share`` defaults to the largest planned share.
        """
        sampled_size = (col("copies") * col("size")).alias("taken")
        return self._with_copies(self._sized, share).select(
            "doc_id", "size", "source_size", "target", sampled_size, "copies", "source"
        )

    def documents(self, share: float | None = None) -> DataFrame:
        """Return the sampled documents with all their columns, one row per copy."""
        rows = self._docs.select(
            "source", self._draw.alias("draw"), struct("*").alias("row")
        )
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return self._with_copies(rows, share).select("row", repeats).select("row.*")
