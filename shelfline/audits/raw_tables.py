"""Data quality checks on raw tables: nulls, orphaned keys, duplicates and late-arriving rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    inline_outer,
    lit,
    struct,
    to_date,
    trim,
)

from shelfline.functions.clock import seconds_between
from shelfline.functions.counts import sum_if, sum_or_zero
from shelfline.operators.grids import create_names_df
from shelfline.operators.joins import lookup, union_by_name, filter_not_null
from shelfline.sources.raw import RawTables
from shelfline.sources.schemas import RAW_SCHEMAS

# Parent entity of each foreign key. Tasks, products and library objects are kinds of catalog entry.
FOREIGN_KEYS = {
    "app_questions": {"task_id": "task"},
    "app_product_questions": {"prod_id": "product", "question_id": "question"},
    "app_routes": {"user_id": "user", "store_id": "store"},
    "app_visits": {"user_id": "user", "store_id": "store"},
    "app_images": {"visit_id": "visit", "recognition_id": "event"},
    "rec_inferences": {
        "recognition_id": "photo",
        "library_object_id": "library_object",
    },
    "app_auto_responses": {"visit_id": "visit", "question_id": "question"},
    "app_responses": {"visit_id": "visit", "question_id": "question"},
}
CATALOG_KINDS = ("task", "product", "library_object")
PARENT_KEYS = {
    "question": ("app_questions", "question_id"),
    "user": ("app_users", "user_id"),
    "store": ("app_stores", "store_id"),
    "visit": ("app_visits", "visit_id"),
    "event": ("rec_recognitions", "event_id"),
    "photo": ("rec_recognitions", "recognition_id"),
}

LATE_THRESHOLD_S = 24 * 3600


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, null count and blank count, computed in a single pass."""

    def build_profile(position: int, name: str, data_type: str) -> Column:
        is_blank = trim(df[name]) == "" if data_type == "string" else lit(False)
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(df[name].isNull()).alias("null_count"),
            count_if(is_blank).alias("blank_count"),
        )

    profiles = [
        build_profile(position, *column) for position, column in enumerate(df.dtypes, 1)
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline_outer("profiles"))


def profile_validated_tables(raw: RawTables) -> DataFrame:
    raw.check_schemas()
    profile_dfs = (
        profile_columns(raw[table]).select(lit(table).alias("table_name"), "*")
        for table in RAW_SCHEMAS
    )
    return union_by_name(profile_dfs).drop("column_position")


def _unpivot_foreign_keys(raw: RawTables, table: str) -> DataFrame:
    """Return one row per source row and foreign key column, so the table is scanned only once."""
    fk_structs = (
        struct(
            lit(f"{table}.{column}").alias("child_column"),
            lit(parent).alias("parent"),
            col(column).alias("id"),
        )
        for column, parent in FOREIGN_KEYS[table].items()
    )
    return raw[table].select(inline(array(*fk_structs)))


def count_orphaned_keys(raw: RawTables) -> DataFrame:
    catalog_df = raw["catalog_entries"].filter(col("kind").isin(*CATALOG_KINDS))
    parent_dfs = [catalog_df.select("kind", "entry_id")] + [
        raw[table].select(lit(parent), column)
        for parent, (table, column) in PARENT_KEYS.items()
    ]
    parent_keys_df = union_by_name(
        df.toDF("parent", "id") for df in parent_dfs
    ).distinct()
    foreign_keys_df = union_by_name(
        _unpivot_foreign_keys(raw, table) for table in FOREIGN_KEYS
    )
    key_counts_df = foreign_keys_df.groupBy("child_column", "parent", "id").agg(
        count("*").alias("rows")
    )
    joined_df = lookup(
        key_counts_df, parent_keys_df.withColumn("known", lit(True)), ["parent", "id"]
    )

    child_columns = (
        f"{table}.{column}" for table in FOREIGN_KEYS for column in FOREIGN_KEYS[table]
    )
    is_orphan = col("id").isNotNull() & col("known").isNull()
    return (
        union_by_name(
            [joined_df, create_names_df(raw.spark, "child_column", child_columns)]
        )
        .groupBy("child_column")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            sum_if(col("id").isNull(), "rows").alias("null_rows"),
            sum_if(is_orphan, "rows").alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )


def _count_duplicate_keys(check_name: str, df: DataFrame, *key: str) -> DataFrame:
    key_counts_df = (
        filter_not_null(df, *key).groupBy(*key).agg(count("*").alias("rows"))
    )
    return key_counts_df.select(
        lit(check_name).alias("check_name"),
        count("*").alias("key_count"),
        count_if(col("rows") > 1).alias("repeated_keys"),
        sum_or_zero(col("rows") - 1).alias("surplus_rows"),
        coalesce(F.max("rows"), lit(0)).alias("max_rows"),
    )


def repeated_keys(raw: RawTables, objects_df: DataFrame) -> DataFrame:
    return union_by_name(
        [
            _count_duplicate_keys("library_name", objects_df, "object_name"),
            _count_duplicate_keys(
                "product_question",
                raw["app_product_questions"],
                "prod_id",
                "question_id",
            ),
            _count_duplicate_keys(
                "recognition_event", raw["rec_recognitions"], "event_id"
            ),
            _count_duplicate_keys("image_url", raw["app_images"], "original_url"),
            _count_duplicate_keys(
                "auto_answer", raw["app_auto_responses"], "visit_id", "question_id"
            ),
            _count_duplicate_keys(
                "user_answer", raw["app_responses"], "visit_id", "question_id"
            ),
        ]
    )


def summarise_arrival_lags(visits_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    timestamp_cols = ["created_at", "received_at"]
    tables = {
        "app_visits": visits_df,
        "app_responses": responses_df.select("resp_id", *timestamp_cols).distinct(),
    }
    lags_df = union_by_name(
        df.select(
            lit(name).alias("table_name"),
            to_date("received_at").alias("received_date"),
            seconds_between(*map(col, timestamp_cols)).alias("lag_s"),
        )
        for name, df in tables.items()
    )
    lag = col("lag_s")
    return lags_df.groupBy("table_name", "received_date").agg(
        count("*").alias("row_count"),
        count_if(lag.isNull()).alias("untimed_rows"),
        count_if(lag < 0).alias("early_rows"),
        count_if(lag > LATE_THRESHOLD_S).alias("late_rows"),
        F.max(lag).alias("max_lag_s"),
    )
