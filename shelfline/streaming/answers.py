"""Streaming feeds for manual and automatic answers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfline.marts.graph import Marts
from shelfline.marts.responses import (
    VISIT_QUESTION_KEY,
    RESPONSES_SCHEMA,
    get_latest_manual_answers,
)
from shelfline.operators.joins import union_by_name, filter_not_null
from shelfline.sources.updatable import UpdatableTable, partition_by_id_block
from shelfline.streaming.feeds import (
    Feed,
    create_group_recompute_feed,
    create_update_feed,
)

LATEST_SCHEMA = "visit_id bigint, question_id bigint, resp_id bigint, created_at timestamp_ntz, value string"


def _visit_partitioned_table(marts: Marts, name: str, schema: str) -> UpdatableTable:
    return UpdatableTable(
        marts.warehouse, name, schema, partition_by_id_block("visit_id", marts.settings)
    )


def latest_answer_feed(marts: Marts) -> Feed:
    """Upsert the latest manual answer per visit and question, using the target table as state."""
    table = _visit_partitioned_table(marts, "live_latest_answers", LATEST_SCHEMA)

    def upsert(batch: DataFrame) -> None:
        affected_keys = batch.select(*VISIT_QUESTION_KEY).distinct()
        table.replace(
            affected_keys,
            get_latest_manual_answers(
                union_by_name([table.matching(affected_keys), batch])
            ),
        )

    return create_update_feed(
        filter_not_null(marts.stream("app_responses"), *VISIT_QUESTION_KEY),
        table,
        upsert,
    )


def final_response_feed(marts: Marts) -> Feed:
    """Merge automatic and manual answers into final responses.

    Both sources share one history table, so answers and their visit can arrive in any order.
    """
    auto_stream = marts.stream("app_auto_responses").select(
        lit(True).alias("is_auto"),
        col("aut_resp_id").alias("resp_id"),
        *VISIT_QUESTION_KEY,
        "answer"
    )
    manual_stream = marts.stream("app_responses").select(
        lit(False).alias("is_auto"),
        "resp_id",
        *VISIT_QUESTION_KEY,
        "created_at",
        "value"
    )

    def merge_answers(affected_visits: DataFrame, answers: DataFrame) -> DataFrame:
        auto_answers = answers.filter("is_auto").withColumnRenamed(
            "resp_id", "aut_resp_id"
        )
        snapshot = marts.snapshot().of_visits(affected_visits)
        return snapshot.responses_from(auto_answers, answers.filter(~col("is_auto")))

    table = _visit_partitioned_table(marts, "live_responses", RESPONSES_SCHEMA)
    stream = filter_not_null(
        union_by_name([auto_stream, manual_stream]), *VISIT_QUESTION_KEY
    )
    visits = marts.stream("app_visits").select("visit_id")
    return create_group_recompute_feed(
        stream, table, visits, ["is_auto", "resp_id"], merge_answers
    )
