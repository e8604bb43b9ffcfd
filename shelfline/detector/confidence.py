"""Confidence score statistics per object. The data is heavily skewed towards one best seller."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, try_divide, unix_date

from shelfline.functions.boxes import parse_box, valid_score
from shelfline.functions.clock import week_start
from shelfline.marts.catalog import OBJECT_ID
from shelfline.operators.joins import lookup, filter_not_null
from shelfline.operators.picks import top_per_key
from shelfline.operators.scans import with_cumulative_counts
from shelfline.sources.scratch import materialize

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000


def _filter_valid_scores(detections_df: DataFrame) -> DataFrame:
    return filter_not_null(detections_df, OBJECT_ID).filter(col("score").between(0, 1))


def select_least_confident(
    detections_df: DataFrame, recognitions_df: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each object's lowest-scoring detections from photos pending review."""
    pending_df = recognitions_df.filter(col("is_approved").isNull()).select(
        "recognition_id", col("labeled_image_path").alias("labeled_url")
    )
    candidates_df = _filter_valid_scores(detections_df).join(
        pending_df, "recognition_id"
    )
    queue_df = top_per_key(
        candidates_df, [OBJECT_ID], ["score", "inference_id"], limit, "queue_rank"
    )
    return queue_df.select(
        OBJECT_ID,
        "queue_rank",
        "inference_id",
        "recognition_id",
        "score",
        "labeled_url",
    )


def compute_score_percentiles(detections_df: DataFrame) -> DataFrame:
    """Compute exact percentiles per object, accumulating over distinct scores rather than rows."""
    scores_df = _filter_valid_scores(detections_df).select(
        "inference_id", OBJECT_ID, "score"
    )
    histogram_df = materialize(scores_df.groupBy(OBJECT_ID, "score").count())
    percentiles_df = with_cumulative_counts(histogram_df, [OBJECT_ID], "score").select(
        OBJECT_ID,
        "score",
        col("count_in_group").alias("object_detections"),
        (col("count_so_far") / col("count_in_group")).alias("score_percentile"),
    )
    return lookup(scores_df, percentiles_df, [OBJECT_ID, "score"], "inner")


def compute_score_drift(
    detections_df: DataFrame, recognitions_df: DataFrame, baseline_weeks: int = 4
) -> DataFrame:
    """Compare each object's weekly mean score with its mean over the preceding calendar weeks."""
    recognition_weeks_df = recognitions_df.select(
        "recognition_id", week_start(col("received_at")).alias("week_start")
    )
    weekly_totals_df = (
        _filter_valid_scores(detections_df)
        .join(recognition_weeks_df, "recognition_id")
        .groupBy(OBJECT_ID, "week_start")
        .agg(count("*").alias("detections"), F.sum("score").alias("score_sum"))
    )
    baseline_window = (
        Window.partitionBy(OBJECT_ID)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    baseline = F.sum("score_sum").over(baseline_window) / F.sum("detections").over(
        baseline_window
    )
    means_df = weekly_totals_df.select(
        OBJECT_ID,
        "week_start",
        "detections",
        (col("score_sum") / col("detections")).alias("mean_score"),
        baseline.alias("baseline_score"),
    )
    return means_df.withColumn(
        "score_ratio", try_divide("mean_score", "baseline_score")
    )


def estimate_object_quantiles(detections_df: DataFrame) -> DataFrame:
    """Estimate quantiles per object with mergeable sketches, so only summaries are shuffled."""
    quantiles_df = (
        filter_not_null(detections_df, OBJECT_ID)
        .withColumn("height", parse_box("bounding_box", ["height"])["height"])
        .groupBy(OBJECT_ID)
        .agg(
            count("height").alias("heights"),
            count(valid_score()).alias("scores"),
            percentile_approx("height", 0.5, QUANTILE_ACCURACY).alias("height_p50"),
            percentile_approx(valid_score(), [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
                "spread"
            ),
        )
    )
    names = ("score_p10", "score_p50", "score_p90")
    quantile_cols = {name: col("spread")[index] for index, name in enumerate(names)}
    return quantiles_df.withColumns(quantile_cols).drop("spread")
