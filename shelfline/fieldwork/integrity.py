"""Suspicious visit signals, aggregated per agent.

Any single signal can be a false positive, caused for example by a wrong clock or incorrect store
coordinates. Agents with an unusually high share of suspicious visits are the ones to investigate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    substring_index,
)

from shelfline.audits.reused_photos import find_reuse_candidates
from shelfline.fieldwork.agents import compute_travel_legs
from shelfline.functions.clock import month_start
from shelfline.marts.sales_force import get_dated_visits
from shelfline.operators.joins import lookup, union_by_name
from shelfline.operators.measures import following, running_max
from shelfline.operators.scans import scan_groups
from shelfline.settings import Settings
from shelfline.sources.scratch import materialize

MIN_VISIT_MINUTES = 2
MAX_SPEED_KMH = 120


def _find_overlapping_visits(visits: DataFrame) -> DataFrame:
    """Find visits that overlap another by the same agent, in one scan without generating pairs."""
    start = col("created_at_ts")
    end = col("completed_at_ts")
    measures = {
        "busy_until": running_max(end, inclusive=False),
        "next_start": following(start),
    }
    with_bounds = scan_groups(
        visits.filter(end > start), ["user_id"], ["created_at_ts", "visit_id"], measures
    )
    return with_bounds.filter((col("busy_until") > start) | (col("next_start") < end))


def _find_visits_with_reused_photos(
    visits: DataFrame, images: DataFrame, settings: Settings
) -> DataFrame:
    """Find visits that reuse a photo submitted for a visit with an earlier start time."""
    is_placeholder = substring_index("original_url", "/", -1).isin(
        *settings.placeholder_images
    )
    sort_key = struct("created_at_ts", "visit_id")
    candidates = find_reuse_candidates(
        images.filter(~is_placeholder), get_dated_visits(visits)
    )
    candidates = materialize(
        candidates.select("original_url", "created_at_ts", "visit_id")
    )
    first_uses = candidates.groupBy("original_url").agg(F.min(sort_key).alias("first"))
    return lookup(candidates, first_uses, "original_url", "inner").filter(
        sort_key > col("first")
    )


def count_suspicious_visits(
    visits: DataFrame, stores: DataFrame, images: DataFrame, settings: Settings
) -> DataFrame:
    """Count suspicious visits per agent and month.

    ``images`` must be the raw table, before URLs are deduplicated.
    """
    signals = {
        "too_short": visits.filter(col("duration_min") < MIN_VISIT_MINUTES),
        "overlapping": _find_overlapping_visits(visits),
        "too_fast": compute_travel_legs(visits, stores).filter(
            col("speed_kmh") > MAX_SPEED_KMH
        ),
        "reused_photo": _find_visits_with_reused_photos(visits, images, settings),
    }
    visit_flags = (
        union_by_name(
            df.select("visit_id", lit(signal).alias("sign"))
            for signal, df in signals.items()
        )
        .groupBy("visit_id")
        .agg(*(bool_or(col("sign") == signal).alias(signal) for signal in signals))
    )
    suspicious_count = count_if(greatest(*signals))
    return (
        get_dated_visits(visits)
        .join(visit_flags, "visit_id", "left")
        .groupBy("user_id", month_start(col("visit_date")).alias("month_start"))
        .agg(
            count("*").alias("visits"),
            *(count_if(col(signal)).alias(signal) for signal in signals),
            suspicious_count.alias("doubtful_visits"),
            (suspicious_count / count("*")).alias("doubtful_share"),
        )
    )
