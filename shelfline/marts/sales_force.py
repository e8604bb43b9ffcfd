"""Field agents, their routes and visits, and the stores they serve."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, initcap, to_date, when

from shelfline.functions.clock import duration_minutes, to_local
from shelfline.operators.joins import semi_join, lookup, filter_not_null
from shelfline.settings import Settings

# Maps the app's Spanish store columns to the names used in reports.
STORE_COLUMNS = {
    "store_id": "store_id",
    "codbi": "client_id",
    "nomcli": "client_name",
    "nomcolonia": "neighborhood",
    "nomgiro": "business_type",
    "nomjefe": "supervisor_name",
    "cedi_name": "cedi",
    "tamanio_1": "size_1",
    "tamanio_2": "size_2",
    "puertas": "doors",
    "gerencia_comercial": "commercial_management",
    "gerencia_ventas": "sales_management",
    "lat": "latitude",
    "lon": "longitude",
}
# Manually entered store columns with inconsistent casing.
TITLE_CASE_COLUMNS = (
    "client_name",
    "neighborhood",
    "business_type",
    "supervisor_name",
    "cedi",
)

VISITS_SCHEMA = (
    "visit_id bigint, store_id bigint, user_id bigint, created_at_ts timestamp_ntz,"
    " completed_at_ts timestamp_ntz, duration_min double, visit_completed boolean"
)


def get_field_agents(users: DataFrame, settings: Settings) -> DataFrame:
    """Return all users with the agent role, including former agents, whose work still counts."""
    return users.filter(col("role") == settings.agent_role)


def clean_users(agents: DataFrame) -> DataFrame:
    return agents.filter("is_active").select(
        "user_id", "identification", initcap("fullname").alias("fullname")
    )


def clean_stores(stores: DataFrame) -> DataFrame:
    return stores.filter("is_active").select(
        *(
            (
                initcap(source_col)
                if target_col in TITLE_CASE_COLUMNS
                else col(source_col)
            ).alias(target_col)
            for source_col, target_col in STORE_COLUMNS.items()
        )
    )


def clean_routes(routes: DataFrame, agents: DataFrame) -> DataFrame:
    agent_routes = semi_join(routes.filter("is_active"), agents, "user_id")
    return agent_routes.select("user_id", "route_id", "store_id")


def clean_visits(visits: DataFrame, agents: DataFrame, settings: Settings) -> DataFrame:
    """Return agents' active visits in local time; ``visits`` may be a streaming DataFrame."""
    start = col("created_at")
    end = col("completed_at")
    return semi_join(visits.filter("is_active"), agents, "user_id").select(
        "visit_id",
        "store_id",
        "user_id",
        to_local(start, settings.hours_behind_utc).alias("created_at_ts"),
        to_local(end, settings.hours_behind_utc).alias("completed_at_ts"),
        duration_minutes(start, end).alias("duration_min"),
        "visit_completed",
    )


def get_dated_visits(visits: DataFrame) -> DataFrame:
    """Return clean visits that have a start time, adding its local date as ``visit_date``."""
    started_visits = filter_not_null(visits, "created_at_ts")
    return started_visits.withColumn("visit_date", to_date("created_at_ts"))


def positive_duration() -> Column:
    """Return a clean visit's duration in minutes, or null if it is not positive."""
    return when(col("duration_min") > 0, col("duration_min"))


def with_cedi(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the store's distribution centre; null for unknown and inactive stores."""
    return lookup(df, stores.select("store_id", "cedi"), "store_id")
