"""Star schema in which every foreign key matches exactly one dimension member.

Dimensions use natural keys, with one sentinel key reserved for null. Keys are therefore stable
across runs and can be assigned to facts without a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from shelfline.marts.graph import Marts
from shelfline.operators.joins import anti_join, lookup, union_by_name, filter_not_null
from shelfline.sources.scratch import materialize

UNKNOWN_KEY = -7_777_777_777_777_777_777

# Dimension name -> (id column, source mart, label column).
DIMENSIONS = {
    "store": ("store_id", "stores", "client_name"),
    "agent": ("user_id", "users", "fullname"),
    "question": ("question_id", "questions", "question_text"),
    "object": ("library_object_id", "objects", "object_name"),
}
FACTS = {"visits": "visits", "answers": "responses", "facings": "shelf_facts"}

_MEMBER_KEY = ["dimension", "member_key"]


class ReferentialIntegrityError(ValueError):
    """Raised when a key does not match exactly one dimension member."""


def _key(id_column: str) -> Column:
    return coalesce(id_column, lit(UNKNOWN_KEY))


def _get_dimension_keys(fact_df: DataFrame) -> dict[str, str]:
    return {
        name: column
        for name, (column, _, _) in DIMENSIONS.items()
        if column in fact_df.columns
    }


def _publish_fact(marts: Marts, name: str) -> DataFrame:
    """Write a fact table and return the dimension references from the stored rows."""
    fact_df = getattr(marts, FACTS[name])
    dimension_keys = _get_dimension_keys(fact_df)
    keyed_df = fact_df.withColumns(
        {f"{dim}_key": _key(column) for dim, column in dimension_keys.items()}
    )
    fk_structs = (
        struct(
            lit(dim).alias("dimension"),
            col(column).alias("member_id"),
            col(f"{dim}_key").alias("member_key"),
        )
        for dim, column in dimension_keys.items()
    )
    published_df = marts.warehouse.publish(f"fact_{name}", keyed_df)
    return published_df.select(lit(name).alias("fact"), inline(array(*fk_structs)))


def _publish_dimension(marts: Marts, name: str, ref_counts_df: DataFrame) -> DataFrame:
    id_column, mart_name, label_column = DIMENSIONS[name]
    listed_df = (
        getattr(marts, mart_name)
        .select(id_column, label_column)
        .toDF("member_id", "label")
    )
    referenced_df = filter_not_null(
        ref_counts_df.filter(col("dimension") == name).select("member_id"), "member_id"
    )
    members_by_status = {
        "listed": listed_df,
        "inferred": anti_join(referenced_df, listed_df, "member_id"),
        "unknown": marts.spark.range(1).select(),
    }
    members_df = union_by_name(
        df.withColumn("status", lit(status)) for status, df in members_by_status.items()
    )
    keyed_df = members_df.select(
        "member_id", _key("member_id").alias("member_key"), "status", "label"
    )
    return marts.warehouse.publish(f"dim_{name}", keyed_df).select(
        lit(name).alias("dimension"), "*"
    )


def check_references(members_df: DataFrame, references_df: DataFrame) -> None:
    """Raise unless every key in the dimensions or facts matches exactly one dimension member."""
    grouped = union_by_name(
        [members_df.select(*_MEMBER_KEY, "status"), references_df.select(*_MEMBER_KEY)]
    ).groupBy(*_MEMBER_KEY)
    violation = (
        grouped.agg(count("status").alias("members"))
        .filter(col("members") != 1)
        .first()
    )
    if violation:
        raise ReferentialIntegrityError(
            "the {} key {} has {} members".format(*violation)
        )


def publish_star(marts: Marts) -> DataFrame:
    """Overwrite the fact and dimension tables; return each member with its row count per fact."""
    references_df = union_by_name(_publish_fact(marts, name) for name in FACTS)
    count_aggs = (count_if(col("fact") == name).alias(name) for name in FACTS)
    ref_counts_df = materialize(
        references_df.groupBy(*_MEMBER_KEY, "member_id").agg(*count_aggs)
    )
    members_df = union_by_name(
        _publish_dimension(marts, name, ref_counts_df) for name in DIMENSIONS
    )
    check_references(members_df, ref_counts_df)
    return lookup(members_df, ref_counts_df.drop("member_id"), _MEMBER_KEY).fillna(
        0, list(FACTS)
    )
