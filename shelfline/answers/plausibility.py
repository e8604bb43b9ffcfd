"""Validate answers against task definitions, detector output and other answers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    trim,
    when,
    zeroifnull,
)

from shelfline.functions.text import is_blank, parse_whole_number
from shelfline.marts.catalog import OBJECT_ID
from shelfline.marts.responses import (
    VISIT_QUESTION_KEY,
    is_numeric_question,
    get_latest_manual_answers,
)
from shelfline.operators.joins import semi_join, lookup, filter_not_null
from shelfline.operators.picks import last_per_key
from shelfline.operators.scans import histogram_medians
from shelfline.sources.scratch import materialize

QUESTION_KEY = ["question_id"]


def completion(responses: DataFrame, questions: DataFrame) -> DataFrame:
    """Compute the completion rate per visit and task.

    ``questions`` must be the raw table, which retains each question's ``task_id``.
    """
    active_questions = questions.filter("is_active")
    is_answered = col("is_active") & ~is_blank(col("ultima_respuesta"))
    question_flags = (
        lookup(
            responses, active_questions.select("question_id", "is_active"), QUESTION_KEY
        )
        .groupBy(*VISIT_QUESTION_KEY, "task_id")
        .agg(
            bool_or(is_answered).alias("answered"),
            bool_or(is_answered & (col("fuente") == "auto")).alias("automatic"),
        )
    )
    answer_counts = question_flags.groupBy("visit_id", "task_id").agg(
        count_if(col("answered")).alias("answered_questions"),
        count_if(col("automatic")).alias("auto_questions"),
    )
    question_counts = active_questions.groupBy("task_id").agg(
        count("*").alias("active_questions")
    )
    return lookup(answer_counts, question_counts, "task_id").select(
        "visit_id",
        "task_id",
        zeroifnull("active_questions").alias("active_questions"),
        "answered_questions",
        "auto_questions",
        (col("answered_questions") / col("active_questions")).alias("completion"),
    )


def agreement(
    auto_answers: DataFrame,
    manual_answers: DataFrame,
    questions: DataFrame,
    visits: DataFrame,
) -> DataFrame:
    """Compare the latest automatic and manual answers wherever a visit has both."""
    latest_auto = last_per_key(
        auto_answers.select(*VISIT_QUESTION_KEY, "aut_resp_id", "answer"),
        VISIT_QUESTION_KEY,
        ["aut_resp_id"],
    )
    pairs = filter_not_null(
        latest_auto.join(get_latest_manual_answers(manual_answers), VISIT_QUESTION_KEY),
        "answer",
        "value",
    )
    pairs = semi_join(semi_join(pairs, questions, QUESTION_KEY), visits, "visit_id")
    comparisons = pairs.select(
        *QUESTION_KEY,
        (parse_whole_number(col("answer")) - parse_whole_number(col("value"))).alias(
            "error"
        ),
        (lower(trim("answer")) == lower(trim("value"))).alias("same_text"),
    )
    is_match = col("same_text") | (col("error") == 0)
    return comparisons.groupBy(*QUESTION_KEY).agg(
        count("*").alias("pairs"),
        (count_if(is_match) / count("*")).alias("agreement"),
        count("error").alias("numeric_pairs"),
        avg("error").alias("mean_error"),
        avg(F.abs("error")).alias("mean_abs_error"),
    )


def _parse_numeric_answers(responses: DataFrame) -> DataFrame:
    """Parse non-null answers to numeric questions into ``number`` (null if not a whole number)."""
    numeric_answers = filter_not_null(
        responses.filter(is_numeric_question()), "ultima_respuesta"
    )
    return numeric_answers.withColumn(
        "number", parse_whole_number(col("ultima_respuesta"))
    )


def count_detected_facings(sightings: DataFrame, products: DataFrame) -> DataFrame:
    """Sum detected facings per visit and question, over the objects mapped to that question."""
    question_objects = products.select("question_id", OBJECT_ID).distinct()
    matched_sightings = lookup(sightings, question_objects, OBJECT_ID, "inner")
    return matched_sightings.groupBy(*VISIT_QUESTION_KEY).agg(
        F.sum("facings").alias("detected")
    )


def reconcile_facings(
    responses: DataFrame, sightings: DataFrame, products: DataFrame
) -> DataFrame:
    detectable_questions = (
        filter_not_null(products, OBJECT_ID).select(*QUESTION_KEY).distinct()
    )
    numeric_answers = filter_not_null(_parse_numeric_answers(responses), "number")
    reported_facings = semi_join(numeric_answers, detectable_questions, QUESTION_KEY)
    detected = zeroifnull("detected")
    return lookup(
        reported_facings,
        count_detected_facings(sightings, products),
        VISIT_QUESTION_KEY,
    ).select(
        *VISIT_QUESTION_KEY,
        "resp_id",
        "fuente",
        col("number").alias("answered"),
        detected.alias("detected"),
        (col("number") - detected).alias("difference"),
    )


def _compute_median_and_mad(numeric_answers: DataFrame) -> DataFrame:
    histogram = materialize(numeric_answers.groupBy(*QUESTION_KEY, "number").count())
    medians = histogram_medians(histogram, QUESTION_KEY, "number", "median_value")
    group_columns = [*QUESTION_KEY, "median_value"]
    deviation_histogram = (
        lookup(histogram, medians, QUESTION_KEY, "inner")
        .groupBy(
            *group_columns, F.abs(col("number") - col("median_value")).alias("distance")
        )
        .agg(F.sum("count").alias("count"))
    )
    return histogram_medians(
        materialize(deviation_histogram), group_columns, "distance", "median_deviation"
    )


def find_outliers(responses: DataFrame, max_deviations: int = 10) -> DataFrame:
    """Find outliers by median absolute deviation (MAD), and answers that are not whole numbers.

    The median and MAD are both exact, computed from a histogram of each question's values.
    """
    output_columns = [*VISIT_QUESTION_KEY, "resp_id", "ultima_respuesta"]
    answers = materialize(
        _parse_numeric_answers(responses).select(*output_columns, "number")
    )
    question_stats = materialize(
        _compute_median_and_mad(filter_not_null(answers, "number"))
    )
    threshold = max_deviations * greatest("median_deviation", lit(1))
    is_outlier = F.abs(col("number") - col("median_value")) > threshold
    reason = when(col("number").isNull(), "not_whole").when(is_outlier, "outlier")
    classified_answers = lookup(answers, question_stats, QUESTION_KEY).select(
        *output_columns, reason.alias("reason"), "median_value", "median_deviation"
    )
    return filter_not_null(classified_answers, "reason")
