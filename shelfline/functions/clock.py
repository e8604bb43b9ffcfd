"""Arithmetic on ``timestamp_ntz`` columns that does not depend on the session time zone.

``unix_timestamp`` and ``date_trunc`` convert via the session time zone and shift timestamps that
fall in a daylight-saving gap, so this module uses intervals and dates instead.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, to_date, trunc


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a wall-clock time as a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def minutes(count: int) -> Column:
    """Return an interval literal of ``count`` minutes."""
    return make_dt_interval(mins=lit(count))


def to_local(utc_timestamp: Column, hours_behind_utc: int) -> Column:
    return utc_timestamp - minutes(60 * hours_behind_utc)


def to_seconds(timestamp: Column) -> Column:
    """Return whole seconds since year 1. This epoch ensures truncation always rounds down."""
    return (timestamp - timestamp_literal(datetime.min)).cast("long")


def to_microseconds(timestamp: Column) -> Column:
    """Return microseconds since year 1."""
    return (
        (timestamp - timestamp_literal(datetime.min)).cast("decimal(18,6)") * 1_000_000
    ).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def minutes_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in minutes, including fractional seconds."""
    return seconds_between(start, end) / 60


def duration_minutes(start: Column, end: Column) -> Column:
    """Return ``end - start`` in minutes, after truncating both timestamps to whole seconds."""
    return (to_seconds(end) - to_seconds(start)) / 60


def hour_start(timestamp: Column) -> Column:
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: Column) -> Column:
    return trunc(to_date(timestamp), "month")
