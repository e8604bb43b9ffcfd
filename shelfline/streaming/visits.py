"""Streaming visit feeds. Each micro-batch uses the current snapshot of users and stores."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit

from shelfline.functions.clock import hour_start
from shelfline.marts.graph import Marts
from shelfline.marts.sales_force import (
    VISITS_SCHEMA,
    clean_visits,
    get_dated_visits,
    positive_duration,
    with_cedi,
)
from shelfline.operators.joins import (
    anti_join,
    semi_join,
    union_by_name,
    filter_not_null,
)
from shelfline.sources.schemas import RAW_SCHEMAS
from shelfline.sources.scratch import materialize
from shelfline.sources.updatable import (
    UpdatableTable,
    partition_by_id_block,
    partition_by_week,
)
from shelfline.streaming.feeds import Feed, create_update_feed

HOURLY_SCHEMA = (
    "cedi string, hour_start timestamp_ntz, visits bigint, completed_visits bigint,"
    " mean_duration_min double"
)
_COUNTED_VISITS_SCHEMA = (
    "visit_id bigint, store_id bigint, hour_start timestamp_ntz, duration_min double,"
    " visit_completed boolean"
)
_PENDING_KEY = ["visit_id", "waits_for"]


def _clean_visit_feed(
    marts: Marts,
    table: UpdatableTable,
    foreign_keys: Mapping[str, str],
    write_batch: Callable[[DataFrame, Marts], None],
) -> Feed:
    """Build a feed that passes cleaned visits to ``write_batch``, which must be idempotent.

    ``foreign_keys`` maps each id column to the raw table it references. A visit with an unmatched
    id is buffered, then reprocessed in the first batch that finds the referenced row.
    """
    pending_table = UpdatableTable(
        marts.warehouse,
        f"{table.short_name}_waiting",
        f"{RAW_SCHEMAS['app_visits']}, waits_for string",
        partition_by_id_block("visit_id", marts.settings),
    )

    def apply_batch(batch: DataFrame) -> None:
        pending_table.recover()
        snapshot = marts.snapshot()
        resolved_dfs = []
        unmatched_dfs = []
        for join_key, table_name in foreign_keys.items():
            pending_visits = pending_table.read().filter(col("waits_for") == join_key)
            resolved_dfs.append(
                semi_join(pending_visits, snapshot.raw[table_name], join_key)
            )
            unmatched_visits = anti_join(
                filter_not_null(batch, join_key), snapshot.raw[table_name], join_key
            )
            unmatched_dfs.append(
                unmatched_visits.withColumn("waits_for", lit(join_key))
            )
        resolved_visits = materialize(union_by_name(resolved_dfs))
        retry_visits = anti_join(
            resolved_visits.drop("waits_for").distinct(), batch, "visit_id"
        )
        write_batch(
            clean_visits(
                union_by_name([batch, retry_visits]), snapshot.agents, marts.settings
            ),
            snapshot,
        )
        pending_table.add_missing(union_by_name(unmatched_dfs), _PENDING_KEY)
        if not resolved_visits.isEmpty():
            pending_table.replace(
                resolved_visits.select(*_PENDING_KEY), resolved_visits.limit(0)
            )

    return create_update_feed(
        marts.stream("app_visits").filter("is_active"), table, apply_batch
    )


def visit_feed(marts: Marts) -> Feed:
    """Build the append-only ``live_visits`` feed, skipping visits that are already stored."""
    table = UpdatableTable(
        marts.warehouse,
        "live_visits",
        VISITS_SCHEMA,
        partition_by_week("created_at_ts"),
    )

    def append_new_visits(visits: DataFrame, snapshot: Marts) -> None:
        table.add_missing(materialize(visits), ["visit_id"])

    return _clean_visit_feed(marts, table, {"user_id": "app_users"}, append_new_visits)


def aggregate_hourly_visits(visits: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate cleaned visits by distribution centre and their ``hour_start`` column."""
    return (
        with_cedi(visits, stores)
        .groupBy("cedi", "hour_start")
        .agg(
            count("*").alias("visits"),
            count_if(col("visit_completed")).alias("completed_visits"),
            avg(positive_duration()).alias("mean_duration_min"),
        )
    )


def hourly_visit_feed(marts: Marts) -> Feed:
    """Build the feed that maintains ``live_hourly_visits``.

    Each batch recomputes the hours it affects, so a visit is reassigned to the correct
    distribution centre once its store record arrives.
    """
    warehouse = marts.warehouse
    table_name = "live_hourly_visits"
    partitioning = partition_by_week("hour_start")
    table = UpdatableTable(warehouse, table_name, HOURLY_SCHEMA, partitioning)
    history = UpdatableTable(
        warehouse, f"{table_name}_history", _COUNTED_VISITS_SCHEMA, partitioning
    )

    def recompute_affected_hours(visits: DataFrame, snapshot: Marts) -> None:
        history.recover()
        hour = hour_start(col("created_at_ts"))
        visits = materialize(get_dated_visits(visits).withColumn("hour_start", hour))
        history.add_missing(visits, ["visit_id"])
        affected_hours = visits.select("hour_start").distinct()
        table.replace(
            affected_hours,
            aggregate_hourly_visits(history.matching(affected_hours), snapshot.stores),
        )

    foreign_keys = {"user_id": "app_users", "store_id": "app_stores"}
    return _clean_visit_feed(marts, table, foreign_keys, recompute_affected_hours)
