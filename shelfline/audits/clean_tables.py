"""Row count reconciliation from raw tables to marts, and consistency checks across marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from shelfline.functions.counts import sum_if, sum_or_zero
from shelfline.marts.graph import Marts
from shelfline.marts.responses import VISIT_QUESTION_KEY, excludes_auto_answers
from shelfline.operators.joins import lookup, union_by_name


def _with_match_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``: true if the row's key exists in ``lookup_df``, otherwise null.

    ``lookup_df`` must be unique on ``key``.
    """
    return lookup(df, lookup_df.select(key, lit(True).alias(flag_column)), key)


def _not_true(flag_column: str) -> Column:
    return ~col(flag_column).eqNullSafe(True)


def _count_by_outcome(df: DataFrame, outcome: Column) -> DataFrame:
    return df.groupBy(outcome.alias("outcome")).agg(count("*").alias("row_count"))


def _count_visit_outcomes(marts: Marts) -> DataFrame:
    outcome = (
        when(_not_true("is_active"), "inactive")
        .when(_not_true("by_agent"), "not_agent")
        .otherwise("kept")
    )
    return _count_by_outcome(
        _with_match_flag(marts.raw["app_visits"], marts.agents, "user_id", "by_agent"),
        outcome,
    )


def _count_image_outcomes(marts: Marts) -> DataFrame:
    images = _with_match_flag(
        marts.raw["app_images"], marts.visits, "visit_id", "visit_kept"
    )
    is_eligible = col("is_active") & col("visit_kept")
    # Wrap the URL in a struct so that count_distinct counts null as a distinct value.
    distinct_url_count = count_distinct(when(is_eligible, struct("original_url")))
    counts = images.agg(
        count_if(_not_true("is_active")).alias("inactive"),
        count_if(col("is_active") & _not_true("visit_kept")).alias("visit_dropped"),
        (count_if(is_eligible) - distinct_url_count).alias("repeated_url"),
        distinct_url_count.alias("kept"),
    )
    return counts.unpivot([], None, "outcome", "row_count").filter(col("row_count") > 0)


def _count_auto_answer_outcomes(marts: Marts) -> DataFrame:
    questions = marts.raw["app_questions"].select(
        "question_id",
        "is_active",
        excludes_auto_answers(marts.settings).alias("barred"),
    )
    answers = lookup(marts.raw["app_auto_responses"], questions, "question_id")
    outcome = (
        when(col("barred").isNull(), "unknown_question")
        .when(col("barred"), "excluded_text")
        .when(_not_true("is_active"), "inactive_question")
        .when(_not_true("visit_kept"), "visit_dropped")
        .otherwise("kept")
    )
    return _count_by_outcome(
        _with_match_flag(answers, marts.visits, "visit_id", "visit_kept"), outcome
    )


def build_row_funnel(marts: Marts) -> DataFrame:
    outcomes = {
        "app_visits": _count_visit_outcomes(marts),
        "app_images": _count_image_outcomes(marts),
        "app_auto_responses": _count_auto_answer_outcomes(marts),
    }
    return union_by_name(
        counts.select(lit(table).alias("table_name"), "*")
        for table, counts in outcomes.items()
    )


def _evaluate_rules(
    df: DataFrame, checked_count: Column, **failure_counts: Column
) -> DataFrame:
    """Evaluate multiple rules, given as aggregate expressions, in a single pass over ``df``."""
    counts = df.agg(
        checked_count.alias("checked_rows"),
        *(failure_counts[rule].alias(rule) for rule in failure_counts)
    )
    return counts.unpivot(
        "checked_rows", list(failure_counts), "rule_name", "failed_rows"
    )


def _evaluate_event_rules(marts: Marts) -> list[DataFrame]:
    """Count unmatched images and detections by ``event_id``, regardless of detection location."""
    detection_counts = marts.detections.groupBy("recognition_id").agg(
        count("*").alias("detections")
    )
    recognitions = marts.raw["rec_recognitions"].select("recognition_id", "event_id")
    count_dfs = [
        detection_counts.join(recognitions, "recognition_id", "left"),
        marts.unique_images.select("event_id", lit(1).alias("images")),
    ]
    event_counts = (
        union_by_name(count_dfs)
        .groupBy("event_id")
        .agg(F.sum("images").alias("images"), F.sum("detections").alias("detections"))
    )

    def count_unmatched(count_column: str, other_column: str) -> Column:
        return sum_if(
            col("event_id").isNull() | col(other_column).isNull(), count_column
        )

    return [
        _evaluate_rules(
            event_counts,
            sum_or_zero("images"),
            image_without_detections=count_unmatched("images", "detections"),
        ),
        _evaluate_rules(
            event_counts,
            sum_or_zero("detections"),
            detection_without_image=count_unmatched("detections", "images"),
        ),
    ]


def check_consistency(marts: Marts) -> DataFrame:
    visits = _with_match_flag(marts.visits, marts.users, "user_id", "has_user")
    answer_counts = marts.responses.groupBy(*VISIT_QUESTION_KEY).agg(
        count("*").alias("rows"), count("ultima_respuesta").alias("answered")
    )
    results = [
        _evaluate_rules(
            _with_match_flag(visits, marts.stores, "store_id", "has_store"),
            count("*"),
            visit_user_missing=count_if(_not_true("has_user")),
            visit_store_missing=count_if(_not_true("has_store")),
            visit_negative_duration=count_if(col("duration_min") < 0),
        ),
        _evaluate_rules(
            _with_match_flag(marts.routes, marts.stores, "store_id", "has_store"),
            count("*"),
            route_store_missing=count_if(_not_true("has_store")),
        ),
        *_evaluate_event_rules(marts),
        _evaluate_rules(
            answer_counts,
            sum_or_zero("rows"),
            response_null=sum_or_zero(col("rows") - col("answered")),
            response_repeated=sum_if(col("rows") > 1, "rows"),
        ),
    ]
    return union_by_name(results).select("rule_name", "checked_rows", "failed_rows")
