"""Product presence metrics: share of shelf, numeric distribution, pack size mix and store reach."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    rank,
    when,
    zeroifnull,
)

from shelfline.functions.clock import month_start, week_start
from shelfline.functions.counts import sum_if
from shelfline.marts.catalog import FAMILY_PACK, OBJECT_ID, SINGLE_SERVE
from shelfline.operators.grids import cross_join_values
from shelfline.operators.joins import lookup, filter_not_null
from shelfline.sources.scratch import materialize

PACK_CLASSES = ("familiares", "personales", "mixto")
# HyperLogLog sketches with 2**14 registers have a standard error below 1%.
HLL_LG_CONFIG_K = 14


def with_month_start(sightings: DataFrame, *required_columns: str) -> DataFrame:
    """Add ``month_start``, dropping rows where ``visit_date`` or a required column is null."""
    valid_sightings = filter_not_null(sightings, "visit_date", *required_columns)
    return valid_sightings.withColumn("month_start", month_start(col("visit_date")))


def compute_shelf_shares(sightings: DataFrame) -> DataFrame:
    """Compute each object's share of shelf and rank per distribution centre and month.

    Facings are pre-aggregated, so each window partition has only one row per object.
    """
    monthly_facings = (
        with_month_start(sightings, OBJECT_ID)
        .groupBy("cedi", "month_start", OBJECT_ID)
        .agg(F.sum("facings").alias("facings"))
    )
    cedi_month_window = Window.partitionBy("cedi", "month_start")
    return monthly_facings.withColumns(
        {
            "share": col("facings") / F.sum("facings").over(cedi_month_window),
            "share_rank": rank().over(cedi_month_window.orderBy(desc("facings"))),
        }
    )


def compute_numeric_distribution(
    sightings: DataFrame, products: DataFrame
) -> DataFrame:
    store_objects = materialize(
        with_month_start(sightings, "store_id")
        .select("month_start", "store_id", OBJECT_ID)
        .distinct()
    )
    detectable_products = (
        filter_not_null(products, OBJECT_ID).select("prod_id", OBJECT_ID).distinct()
    )
    audited_store_counts = store_objects.groupBy("month_start").agg(
        count_distinct("store_id").alias("stores_audited")
    )
    product_store_counts = (
        lookup(store_objects, detectable_products, OBJECT_ID, "inner")
        .groupBy("month_start", "prod_id")
        .agg(count_distinct("store_id").alias("stores_seen"))
    )
    product_months = cross_join_values(
        detectable_products.select("prod_id").distinct(), store_objects, "month_start"
    )
    stores_seen = zeroifnull("stores_seen")
    return (
        product_months.join(audited_store_counts, "month_start")
        .join(product_store_counts, ["month_start", "prod_id"], "left")
        .select(
            "month_start",
            "prod_id",
            "stores_audited",
            stores_seen.alias("stores_seen"),
            (stores_seen / col("stores_audited")).alias("distribution"),
        )
    )


def compute_pack_size_mix(sightings: DataFrame, products: DataFrame) -> DataFrame:
    """Sum facings by pack size for each store and month.

    An object is classed as family or single-serve if its questions specify that size and never the
    other. Any other object in ``products`` is classed as mixed.
    """
    has_family_pack = bool_or(col("presentation") == FAMILY_PACK)
    has_single_serve = bool_or(col("presentation") == SINGLE_SERVE)
    pack_class = (
        when(has_family_pack & ~has_single_serve, "familiares")
        .when(has_single_serve & ~has_family_pack, "personales")
        .otherwise("mixto")
    )
    object_classes = products.groupBy(OBJECT_ID).agg(pack_class.alias("pack_class"))
    return (
        lookup(with_month_start(sightings, "store_id"), object_classes, OBJECT_ID)
        .groupBy("store_id", "month_start")
        .agg(
            *(
                sum_if(col("pack_class") == name, "facings").alias(name)
                for name in PACK_CLASSES
            ),
            sum_if(col("pack_class").isNull(), "facings").alias("unlisted"),
            F.sum("facings").alias("facings"),
        )
    )


def estimate_store_reach(sightings: DataFrame) -> DataFrame:
    """Estimate weekly distinct stores per object, merging HLL sketches for the cumulative count."""
    weekly_sketches = (
        filter_not_null(sightings, "store_id", "visit_date", OBJECT_ID)
        .groupBy(OBJECT_ID, week_start(col("visit_date")).alias("week_start"))
        .agg(
            F.sum("facings").alias("facings"),
            hll_sketch_agg("store_id", HLL_LG_CONFIG_K).alias("seen"),
        )
    )
    cumulative_window = Window.partitionBy(OBJECT_ID).orderBy("week_start")
    return weekly_sketches.select(
        OBJECT_ID,
        "week_start",
        "facings",
        hll_sketch_estimate("seen").alias("week_stores"),
        hll_sketch_estimate(hll_union_agg("seen").over(cumulative_window)).alias(
            "total_stores"
        ),
    )
