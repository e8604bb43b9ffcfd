"""Reports for sales force supervisors. Days and weeks use local time."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.fieldwork import agents, coverage, integrity
from shelfline.marts.facts import UPLOAD_COLUMNS, count_photo_detections
from shelfline.marts.graph import Source, open_marts


def agent_daily_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise visits, stores, working hours and in-store time per agent and day.

    A visit is assigned to its start date. The total and median include only positive durations,
    and time spent in two overlapping visits is counted twice.
    """
    return agents.summarise_daily_activity(open_marts(spark, source).visits)


def agent_travel_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Compute distance, time and implied speed between an agent's consecutive same-day visits.

    Returns one row per visit, excluding the first of the day. Straight-line distance requires
    coordinates for both stores; speed also requires a positive time gap between the visits.
    """
    marts = open_marts(spark, source)
    return agents.compute_travel_legs(marts.visits, marts.stores)


def overlapping_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of visits by the same agent that overlap in time.

    Returns one row per pair, lower id first, with the overlap in minutes. Visits that only share
    an endpoint do not overlap. ``same_store`` suggests that a visit was opened twice.
    """
    return agents.find_overlapping_visit_pairs(open_marts(spark, source).visits)


def agent_integrity_signals(spark: SparkSession, source: Source) -> DataFrame:
    """Count suspicious visits per agent and month.

    The signals are a duration under two minutes, an overlap with another visit, an implied travel
    speed above 120 km/h, and a non-placeholder photo reused from an earlier visit. A visit with
    multiple signals counts once in ``doubtful_visits``.
    """
    marts = open_marts(spark, source)
    images = marts.raw["app_images"]
    return integrity.count_suspicious_visits(
        marts.visits, marts.stores, images, marts.settings
    )


def visit_evidence(spark: SparkSession, source: Source) -> DataFrame:
    """Return each visit's on-route flag and its image, detection and answer counts.

    There is one row per cleaned visit, and missing counts default to 0. A question counts as
    answered if its final answer is not blank.
    """
    marts = open_marts(spark, source)
    marts.compute_once("visits")
    marts.compute_once("unique_images", *UPLOAD_COLUMNS)
    detection_counts = count_photo_detections(marts.detections, marts.photos)
    return agents.evidence(
        marts.visits, marts.routes, marts.images, detection_counts, marts.responses
    )


def route_weekly_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the assigned and off-route stores visited per agent and week.

    Every agent with a route or a visit gets a row for every week in which any agent worked, so
    inactive weeks are included. ``coverage`` is null for an agent without a route.
    """
    marts = open_marts(spark, source)
    return coverage.compute_route_coverage(marts.visits, marts.routes)


def store_visit_recency(spark: SparkSession, source: Source) -> DataFrame:
    """Return each active store's last visit date, last agent and longest gap between visits.

    ``days_since`` is relative to the latest visit date in the data rather than the current date,
    so reruns are deterministic. Stores that were never visited are included.
    """
    marts = open_marts(spark, source)
    return coverage.compute_visit_recency(marts.visits, marts.stores)


def territory_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up store, visit and agent counts through the sales hierarchy to the grand total.

    ``depth`` is 0 for the grand total and 3 for a distribution centre, and distinguishes subtotals
    from units with a null name. An agent counts once in every unit that they visited.
    """
    marts = open_marts(spark, source)
    return coverage.compute_territory_totals(marts.visits, marts.stores)


def rolling_store_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of stores visited in the last 28 days, per day and distribution centre.

    The counts are exact, and every calendar day from the first visit to the last has a row.
    """
    marts = open_marts(spark, source)
    return coverage.compute_rolling_coverage(marts.visits, marts.stores)
