"""Sessionize each agent's answers into work sessions separated by an inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    floor,
    isnull,
    lag,
    sequence,
    to_date,
    when,
)

from shelfline.functions.clock import minutes, to_seconds, week_start
from shelfline.marts.graph import Marts
from shelfline.operators.joins import (
    anti_join,
    semi_join,
    lookup,
    union_by_name,
    filter_not_null,
)
from shelfline.sources.scratch import materialize
from shelfline.sources.updatable import (
    UpdatableTable,
    partition_by_id_block,
    partition_by_week,
)
from shelfline.streaming.feeds import Feed, create_update_feed

SESSION_GAP_MIN = 30

SESSIONS_SCHEMA = (
    "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, answers bigint,"
    " visits bigint"
)
_MANUAL_ANSWER_SCHEMA = "resp_id bigint, visit_id bigint, created_at timestamp_ntz"
_ANSWER_COLUMNS = ["resp_id", "visit_id", "created_at", "user_id"]
_SESSION_KEY = ["user_id", "session_start"]
_BUCKET_KEY = ["user_id", "slot"]


def _time_bucket(timestamp_col: str) -> Column:
    """Bucket timestamps by the session gap, so an agent's answers in one bucket share a session."""
    return floor(to_seconds(col(timestamp_col)) / (60 * SESSION_GAP_MIN))


def sessionize(answers: DataFrame) -> DataFrame:
    """Group deduplicated answers into sessions.

    Only each agent's time buckets are sorted, so the date range bounds the size of the sort.
    """
    bucketed_answers = answers.withColumn("slot", _time_bucket("created_at"))
    buckets = bucketed_answers.groupBy(*_BUCKET_KEY).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    agent_window = Window.partitionBy("user_id").orderBy("slot")
    within_gap = col("first") <= lag("last").over(agent_window) + minutes(
        SESSION_GAP_MIN
    )
    boundaries = buckets.withColumn(
        "opening", when(within_gap, None).otherwise(col("first"))
    )
    session_starts = boundaries.select(
        *_BUCKET_KEY, F.max("opening").over(agent_window).alias("session_start")
    )
    return (
        lookup(bucketed_answers, session_starts, _BUCKET_KEY, "inner")
        .groupBy(*_SESSION_KEY)
        .agg(
            F.max("created_at").alias("session_end"),
            count("*").alias("answers"),
            count_distinct("visit_id").alias("visits"),
        )
    )


def _read_max_session_days(table: UpdatableTable) -> int:
    return table.warehouse.read_note(table.short_name, "longest") or 0


def _update_max_session_days(table: UpdatableTable, sessions: DataFrame) -> None:
    max_days = (
        sessions.select(F.max(datediff("session_end", "session_start"))).first()[0] or 0
    )
    if max_days > _read_max_session_days(table):
        table.warehouse.write_note(table.short_name, "longest", max_days)


def find_affected_sessions(table: UpdatableTable, answers: DataFrame) -> DataFrame:
    """Return stored sessions that overlap a new answer's time bucket or an adjacent bucket.

    Weekly partitions are pruned using the longest session seen so far, which bounds how early
    an affected session can have started.
    """
    day = col("day")
    answer_dates = answers.select(to_date("created_at").alias("day")).distinct()
    start_dates = sequence(day - (_read_max_session_days(table) + 1), day + 1)
    candidates = table.near(
        answer_dates.select(explode(start_dates).alias("session_start"))
    )
    buckets = explode(
        sequence(_time_bucket("session_start") - 1, _time_bucket("session_end") + 1)
    )
    new_buckets = answers.select(
        "user_id", _time_bucket("created_at").alias("slot")
    ).distinct()
    agent_sessions = semi_join(
        candidates, answers.select("user_id").distinct(), "user_id"
    )
    affected_sessions = semi_join(
        agent_sessions.withColumn("slot", buckets), new_buckets, _BUCKET_KEY
    )
    return affected_sessions.select(*_SESSION_KEY, "session_end").distinct()


def _get_session_answers(sessions: DataFrame, history: UpdatableTable) -> DataFrame:
    """Return the stored answers that belong to the given sessions.

    Joining on agent and time bucket is enough because an agent's sessions never share a bucket.
    """
    time_steps = sequence("session_start", "session_end", minutes(SESSION_GAP_MIN))
    timestamps = sessions.select(
        "user_id",
        explode(array_append(time_steps, col("session_end"))).alias("created_at"),
    )
    buckets = timestamps.select("user_id", _time_bucket("created_at").alias("slot"))
    candidates = history.near(timestamps).withColumn("slot", _time_bucket("created_at"))
    return semi_join(candidates, buckets, _BUCKET_KEY)


def _join_agents(
    marts: Marts, batch: DataFrame, pending_table: UpdatableTable
) -> DataFrame:
    """Join new answers, and pending answers whose visits are in the batch, to their agents.

    Only answers given by an agent are returned. Answers whose visit has not arrived yet are
    buffered in ``pending_table``.
    """
    snapshot = marts.snapshot().of_visits(batch)
    new_answers = filter_not_null(batch, "resp_id")
    resolved_answers = pending_table.matching(
        batch.filter(isnull("resp_id")).select("visit_id")
    )
    answers = lookup(
        union_by_name([new_answers, resolved_answers]),
        snapshot.visits,
        "visit_id",
        "inner",
    )
    answers = materialize(answers.select(*_ANSWER_COLUMNS).distinct())
    pending_table.add_missing(
        anti_join(new_answers, snapshot.raw["app_visits"], "visit_id"), ["resp_id"]
    )
    return answers


def session_feed(marts: Marts) -> Feed:
    """Build the feed that maintains ``live_answer_sessions``.

    A late-arriving answer can extend or merge sessions, so neighbouring sessions are recomputed.
    """
    warehouse = marts.warehouse
    table_name = "live_answer_sessions"
    table = UpdatableTable(
        warehouse, table_name, SESSIONS_SCHEMA, partition_by_week("session_start")
    )
    history = UpdatableTable(
        warehouse,
        f"{table_name}_history",
        f"{_MANUAL_ANSWER_SCHEMA}, user_id bigint",
        partition_by_week("created_at"),
    )
    pending_table = UpdatableTable(
        warehouse,
        f"{table_name}_waiting",
        _MANUAL_ANSWER_SCHEMA,
        partition_by_id_block("visit_id", marts.settings),
    )

    def apply_batch(batch: DataFrame) -> None:
        history.recover()
        pending_table.recover()
        answers = _join_agents(marts, batch, pending_table)
        history.add_missing(answers, ["resp_id"])
        affected_sessions = materialize(find_affected_sessions(table, answers))
        if not affected_sessions.isEmpty():
            answers = answers.union(
                _get_session_answers(affected_sessions, history).select(
                    *_ANSWER_COLUMNS
                )
            ).distinct()
        sessions = materialize(sessionize(answers))
        _update_max_session_days(table, sessions)
        # Weekly partitions are replaced one at a time, so write a cross-week session before
        # deleting the sessions it supersedes from later partitions.
        cross_week_sessions = sessions.filter(
            week_start(col("session_end")) > to_date("session_start")
        )
        if not cross_week_sessions.isEmpty() and not affected_sessions.isEmpty():
            table.replace(
                cross_week_sessions.select(*_SESSION_KEY), cross_week_sessions
            )
        table.replace(
            union_by_name([affected_sessions, sessions]).select(*_SESSION_KEY), sessions
        )

    manual_answers = filter_not_null(
        marts.stream("app_responses"), "visit_id", "created_at"
    )
    streams = [
        manual_answers.select(*_ANSWER_COLUMNS[:-1]),
        marts.stream("app_visits").select("visit_id"),
    ]
    return create_update_feed(union_by_name(streams), table, apply_batch)
