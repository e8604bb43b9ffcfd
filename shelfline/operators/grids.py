"""Densify reports with rows for missing dimension values, without a cross join."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    explode_outer,
    lit,
    raise_error,
    size,
    when,
)

MAX_VALUES = 1_000_000


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame with one row per name."""
    return spark.tvf.explode(lit(list(names))).toDF(column)


def cross_join_values(df: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Repeat each row for every distinct value in a column of ``values``.

    The values are sent to the tasks as a single array, so their cardinality must not grow with the
    data (e.g. calendar dates or detector labels). The query fails above ``MAX_VALUES`` values.
    """
    value_set = collect_set(column)
    error = raise_error(
        f"{column} has more than {MAX_VALUES} values to repeat each row for"
    )
    subquery = values.select(
        when(size(value_set) > MAX_VALUES, error).otherwise(value_set)
    ).scalar()
    exploded = df.withColumn(column, subquery).withColumn(column, explode_outer(column))
    return exploded.filter(col(column).isNotNull())
