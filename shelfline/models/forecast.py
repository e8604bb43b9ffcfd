"""Forecast weekly facings per distribution centre and object using exponential smoothing."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    floor,
    least,
    lit,
    posexplode,
    when,
)

from shelfline.functions.clock import week_start
from shelfline.functions.counts import sum_if, sum_or_zero
from shelfline.operators.joins import filter_not_null
from shelfline.sources.scratch import materialize

SERIES_KEY = ["cedi", "library_object_id"]
# Candidate weekly decay factors. The first is the default if history is too short to backtest.
DECAYS = (0.9, 1.0, 0.8, 0.6, 0.3)


def _smoothed_level(decay: float, first_week: int, origin: int) -> Column:
    """Return the exponentially weighted mean before week ``origin``; missing weeks count as 0."""
    week = col("week")
    weighted_facings = when(
        week < origin, col("facings") * F.pow(decay, origin - 1 - week)
    )
    total_weight = sum(decay**lag for lag in range(origin - first_week))
    return sum_or_zero(weighted_facings) / total_weight


def _select_best_decay(
    weekly_facings: DataFrame, first_week: int, horizon: int
) -> float:
    """Return the decay with the lowest squared error on a holdout of the last ``horizon`` weeks."""
    if first_week > -2 * horizon:
        return DECAYS[0]
    holdout_mean = sum_if(col("week").between(-horizon, -1), "facings") / horizon
    squared_errors = array(
        *(
            (_smoothed_level(decay, first_week, -horizon) - holdout_mean) ** 2
            for decay in DECAYS
        )
    )
    series_errors = (
        weekly_facings.filter(col("week") < 0)
        .groupBy(*SERIES_KEY)
        .agg(squared_errors.alias("misses"))
    )
    total_errors = series_errors.select(
        *(F.sum(col("misses")[index]) for index in range(len(DECAYS)))
    ).first()
    return DECAYS[total_errors.index(min(total_errors))]


def forecast_facings(sightings: DataFrame, cutoff: date, horizon: int = 4) -> DataFrame:
    """Return forecast and actual facings for ``horizon`` weeks, starting with the cutoff's week."""
    cutoff_week_start = cutoff - timedelta(days=cutoff.weekday())
    week_offset = floor(
        datediff(week_start(col("visit_date")), lit(cutoff_week_start)) / 7
    ).alias("week")
    weekly_facings = materialize(
        filter_not_null(sightings, *SERIES_KEY, "visit_date")
        .groupBy(*SERIES_KEY, week_offset)
        .agg(F.sum("facings").alias("facings"))
    )
    first_week = weekly_facings.select(least(F.min("week"), lit(-1))).first()[0]
    level = _smoothed_level(
        _select_best_decay(weekly_facings, first_week, horizon), first_week, 0
    )
    actuals = array(
        *(sum_if(col("week") == step, "facings") for step in range(horizon))
    )
    series = weekly_facings.groupBy(*SERIES_KEY).agg(
        (F.min("week") < 0).alias("known"),
        level.alias("forecast_facings"),
        actuals.alias("actuals"),
    )
    forecasts = series.filter("known").select(
        "*", posexplode("actuals").alias("ahead", "actual")
    )
    return forecasts.select(
        *SERIES_KEY,
        date_add(lit(cutoff_week_start), 7 * col("ahead")).alias("week_start"),
        col("actual").alias("actual_facings"),
        "forecast_facings",
    )
