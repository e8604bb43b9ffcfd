"""Measure label confusion between objects without ground-truth labels.

When the detector reports the same facing under two different labels, at least one is wrong.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct

from shelfline.detector.suppression import suppress_overlaps
from shelfline.marts.catalog import OBJECT_ID
from shelfline.sources.scratch import materialize


def count_label_confusions(detections_df: DataFrame) -> DataFrame:
    """Count suppressions per (kept label, suppressed label) pair where the labels differ."""
    suppressed_df = materialize(suppress_overlaps(detections_df).filter(~col("kept")))
    labels_df = detections_df.select("inference_id", OBJECT_ID, "score")
    suppressed_labels_df = labels_df.toDF(
        "inference_id", "suppressed_object", "suppressed_score"
    )
    kept_labels_df = labels_df.toDF("suppressed_by", "kept_object", "kept_score")
    return (
        suppressed_df.join(suppressed_labels_df, "inference_id")
        .join(kept_labels_df, "suppressed_by")
        .filter(col("kept_object") != col("suppressed_object"))
        .groupBy("kept_object", "suppressed_object")
        .agg(
            count("*").alias("detections"),
            count_distinct("recognition_id").alias("photos"),
            avg(col("kept_score") - col("suppressed_score")).alias("mean_margin"),
        )
    )
