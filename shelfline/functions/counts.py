"""Aggregate expressions for reports that return 0 instead of null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def sum_if(condition: Column, column: str) -> Column:
    return sum_or_zero(when(condition, col(column)))
