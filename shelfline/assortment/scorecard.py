"""Store scorecards: own-product share of shelf and core range coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count_distinct,
    flatten,
    lit,
    size,
    try_divide,
)

from shelfline.assortment.presence import with_month_start
from shelfline.functions.counts import sum_if
from shelfline.functions.text import normalise_label
from shelfline.marts.catalog import OBJECT_ID, get_library_objects, get_products
from shelfline.operators.joins import lookup, filter_not_null
from shelfline.sources.scratch import materialize

_BUSINESS_TYPE_COLUMN = "business_type"


def build_core_range(must_stock: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map each business type's must-stock products to the detector's object ids."""
    required_products = filter_not_null(
        must_stock.withColumn(
            _BUSINESS_TYPE_COLUMN, normalise_label(col(_BUSINESS_TYPE_COLUMN))
        ),
        _BUSINESS_TYPE_COLUMN,
    )
    detectable_products = required_products.join(get_products(catalog), "prod_id").join(
        get_library_objects(catalog), "object_name"
    )
    return detectable_products.select(
        _BUSINESS_TYPE_COLUMN, "prod_id", OBJECT_ID
    ).distinct()


def build_scorecards(
    sightings: DataFrame, stores: DataFrame, products: DataFrame, core_range: DataFrame
) -> DataFrame:
    """Build one scorecard row per active store and month with at least one detected object."""
    monthly_facings = (
        with_month_start(sightings, "store_id", OBJECT_ID)
        .groupBy("store_id", "month_start", OBJECT_ID)
        .agg(F.sum("facings").alias("facings"))
    )
    store_types = stores.select(
        "store_id",
        normalise_label(col(_BUSINESS_TYPE_COLUMN)).alias(_BUSINESS_TYPE_COLUMN),
    )
    own_objects = products.select(OBJECT_ID, lit(True).alias("is_own")).distinct()
    core_range = materialize(core_range)
    core_products_by_object = core_range.groupBy(_BUSINESS_TYPE_COLUMN, OBJECT_ID).agg(
        collect_set("prod_id").alias("listed")
    )
    detected_core_count = size(array_distinct(flatten(collect_list("listed"))))
    store_metrics = (
        lookup(
            lookup(monthly_facings, store_types, "store_id", "inner"),
            own_objects,
            OBJECT_ID,
        )
        .transform(lookup, core_products_by_object, [_BUSINESS_TYPE_COLUMN, OBJECT_ID])
        .groupBy("store_id", "month_start", _BUSINESS_TYPE_COLUMN)
        .agg(
            F.sum("facings").alias("facings"),
            (sum_if(col("is_own"), "facings") / F.sum("facings")).alias("own_share"),
            detected_core_count.cast("long").alias("core_shown"),
        )
    )
    core_range_sizes = core_range.groupBy(_BUSINESS_TYPE_COLUMN).agg(
        count_distinct("prod_id").alias("core_products")
    )
    scorecards = lookup(store_metrics, core_range_sizes, _BUSINESS_TYPE_COLUMN).fillna(
        {"core_products": 0}
    )
    return scorecards.withColumn(
        "core_coverage", try_divide("core_shown", "core_products")
    )
