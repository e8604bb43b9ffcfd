"""Answer history: revisions within a visit, and changes in a store's answers across visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by, struct

from shelfline.functions.clock import seconds_between
from shelfline.marts.responses import VISIT_QUESTION_KEY, MANUAL_ANSWER_ORDER
from shelfline.operators.joins import filter_not_null
from shelfline.operators.measures import previous
from shelfline.operators.runs import run_length_encode
from shelfline.operators.scans import Scan, apply_per_group
from shelfline.sources.scratch import materialize

STORE_QUESTION_KEY = ["store_id", "question_id"]
ANSWER_ORDER = ["fecha_respuesta", "visit_id", "resp_id"]


def _aggregate_revisions(entries: DataFrame, scan: Scan) -> DataFrame:
    lag_columns = {
        "previous_id": previous("resp_id"),
        "previous_value": previous("value"),
    }
    has_changed = col("previous_id").isNotNull() & ~col("value").eqNullSafe(
        col("previous_value")
    )
    versions = scan(
        entries.distinct(), VISIT_QUESTION_KEY, MANUAL_ANSWER_ORDER, lag_columns
    ).groupBy(*VISIT_QUESTION_KEY)
    return versions.agg(
        count("*").alias("versions"),
        count_if(has_changed).alias("changes"),
        min_by("value", struct(*MANUAL_ANSWER_ORDER)).alias("first_answer"),
        max_by("value", struct(*MANUAL_ANSWER_ORDER)).alias("last_answer"),
        seconds_between(F.min("created_at"), F.max("created_at")).alias("span_s"),
    ).filter(col("versions") > 1)


def summarise_revisions(manual_answers: DataFrame) -> DataFrame:
    entries = filter_not_null(manual_answers, *VISIT_QUESTION_KEY).select(
        *VISIT_QUESTION_KEY, *MANUAL_ANSWER_ORDER, "value"
    )
    return apply_per_group(entries, VISIT_QUESTION_KEY, _aggregate_revisions)


def build_store_profiles(responses: DataFrame) -> DataFrame:
    """Return the latest non-null answer per store and question.

    Aggregating by visit first lets the second aggregation also count distinct visits.
    """
    answer_struct = struct(*ANSWER_ORDER, "ultima_respuesta", "fuente")
    profiles = (
        filter_not_null(responses, "store_id", "ultima_respuesta")
        .groupBy(*STORE_QUESTION_KEY, "visit_id")
        .agg(F.max(answer_struct).alias("latest"))
        .groupBy(*STORE_QUESTION_KEY)
        .agg(F.max("latest").alias("latest"), count("*").alias("answered_visits"))
    )
    return profiles.select(
        *STORE_QUESTION_KEY,
        "latest.visit_id",
        "latest.ultima_respuesta",
        "latest.fuente",
        "latest.fecha_respuesta",
        "answered_visits",
    )


def _build_periods(answers: DataFrame, scan: Scan) -> DataFrame:
    return run_length_encode(
        answers, scan, STORE_QUESTION_KEY, ANSWER_ORDER, "ultima_respuesta"
    ).select(
        *STORE_QUESTION_KEY,
        col("run_number").cast("int").alias("version"),
        col("ultima_respuesta").alias("answer"),
        col("run_length").alias("observations"),
        col("run_start").alias("valid_from"),
        col("next_start").alias("valid_to"),
    )


def build_answer_periods(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one validity period per run of consecutive equal answers."""
    valid_responses = filter_not_null(
        responses, "store_id", "ultima_respuesta", "fecha_respuesta"
    )
    answers = materialize(
        valid_responses.select(*STORE_QUESTION_KEY, *ANSWER_ORDER, "ultima_respuesta")
    )
    return apply_per_group(answers, STORE_QUESTION_KEY, _build_periods)
