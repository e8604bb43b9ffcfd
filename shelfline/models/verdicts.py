"""Predict photo approvals and manual answer overrides, mainly from detection confidence."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log1p, try_divide, when, zeroifnull

from shelfline.functions.boxes import valid_score
from shelfline.functions.clock import timestamp_literal
from shelfline.functions.text import parse_whole_number
from shelfline.marts.recognitions import PHOTO_KEY
from shelfline.marts.responses import (
    VISIT_QUESTION_KEY,
    is_numeric_question,
    get_latest_manual_answers,
)
from shelfline.models.fitting import fit_probability, with_group_effect
from shelfline.operators.joins import lookup, filter_not_null
from shelfline.sources.scratch import materialize

# Smoothing pseudo-count: a question's override rate needs far more examples to get full weight.
QUESTION_PRIOR_CASES = 30


def _aggregate_photo_confidence(detections: DataFrame) -> DataFrame:
    return detections.groupBy(*PHOTO_KEY).agg(
        count("*").alias("detections"),
        count(valid_score()).alias("scores"),
        avg(valid_score()).alias("mean_score"),
        F.min(valid_score()).alias("lowest_score"),
    )


def aggregate_visit_confidence(detections: DataFrame, photos: DataFrame) -> DataFrame:
    """Return each visit's detection count and mean and minimum score, pre-aggregating by photo."""
    weighted_mean = try_divide(
        F.sum(col("mean_score") * col("scores")), F.sum("scores")
    )
    grouped_by_visit = lookup(
        photos, _aggregate_photo_confidence(detections), PHOTO_KEY, "inner"
    ).groupBy("visit_id")
    return grouped_by_visit.agg(
        F.sum("detections").alias("detections"),
        weighted_mean.alias("mean_score"),
        F.min("lowest_score").alias("lowest_score"),
    )


def _confidence_features() -> dict[str, Column]:
    return {
        "unscored": col("mean_score").isNull(),
        "mean_doubt": 1 - col("mean_score"),
        "worst_doubt": col("mean_score") - col("lowest_score"),
        "size": log1p("detections"),
    }


def predict_approval_probabilities(
    recognitions: DataFrame, detections: DataFrame, cutoff: datetime
) -> DataFrame:
    """Score photos received at or after the cutoff, training on earlier photos' approval labels."""
    recognition_runs = recognitions.select(
        "recognition_id",
        "is_approved",
        (col("received_at") < timestamp_literal(cutoff)).alias("is_past"),
    )
    photos = materialize(
        recognition_runs.join(
            _aggregate_photo_confidence(detections), PHOTO_KEY, "left"
        )
    )
    label = when(col("is_past"), col("is_approved"))
    probability = fit_probability(photos, label, _confidence_features())
    return photos.filter(~col("is_past")).select(
        "recognition_id",
        "is_approved",
        zeroifnull("detections").alias("detections"),
        probability.alias("approval_probability"),
    )


def _build_override_examples(
    auto_answers: DataFrame,
    manual_answers: DataFrame,
    visits: DataFrame,
    visit_confidence: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    auto_counts = auto_answers.filter(is_numeric_question()).select(
        col("resp_id").alias("aut_resp_id"),
        *VISIT_QUESTION_KEY,
        parse_whole_number(col("answer")).alias("counted"),
    )
    manual_counts = get_latest_manual_answers(manual_answers).select(
        *VISIT_QUESTION_KEY, parse_whole_number(col("value")).alias("checked")
    )
    visit_features = (
        filter_not_null(visits, "created_at_ts")
        .select(
            "visit_id",
            (col("created_at_ts") < timestamp_literal(cutoff)).alias("is_past"),
        )
        .join(visit_confidence, "visit_id", "left")
    )
    paired_counts = lookup(
        filter_not_null(auto_counts, "counted").distinct(),
        manual_counts,
        VISIT_QUESTION_KEY,
    )
    examples = lookup(paired_counts, visit_features, "visit_id", "inner")
    return examples.withColumn("overridden", col("checked") != col("counted"))


def predict_override_probabilities(
    auto_answers: DataFrame,
    manual_answers: DataFrame,
    visits: DataFrame,
    visit_confidence: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Score the eligible automatic counts from visits that start at or after the cutoff."""
    examples = materialize(
        _build_override_examples(
            auto_answers, manual_answers, visits, visit_confidence, cutoff
        )
    )
    label = when(col("is_past"), col("overridden").cast("double"))
    base_rate = examples.select(avg(label)).first()[0] or 0.0
    examples = with_group_effect(
        examples,
        "question_id",
        label - base_rate,
        "question_effect",
        QUESTION_PRIOR_CASES,
    )
    features = {
        **_confidence_features(),
        "question": col("question_effect"),
        "none_counted": col("counted") == 0,
        "magnitude": log1p("counted"),
    }
    probability = fit_probability(examples, label, features)
    return examples.filter(~col("is_past")).select(
        "aut_resp_id",
        *VISIT_QUESTION_KEY,
        "overridden",
        probability.alias("override_probability"),
    )
