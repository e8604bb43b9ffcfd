"""Per-mart incremental merge logic, and the incremental refresh of all nine marts."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from shelfline.functions.counts import sum_or_zero
from shelfline.marts.graph import MART_NAMES, Marts
from shelfline.marts.images import (
    IMAGES_SCHEMA,
    unique_images,
    with_recognition_outcome,
)
from shelfline.marts.recognitions import RECOGNITIONS_SCHEMA
from shelfline.marts.responses import VISIT_QUESTION_KEY, RESPONSES_SCHEMA
from shelfline.marts.sales_force import VISITS_SCHEMA, clean_visits
from shelfline.operators.joins import (
    anti_join,
    build_id_filter,
    semi_join,
    lookup,
    union_by_name,
    filter_not_null,
)
from shelfline.operators.picks import lowest_id_per_key
from shelfline.plans.incremental import IncrementalMart
from shelfline.sources.deliveries import Delivery, FileIndex
from shelfline.sources.schemas import RAW_SCHEMAS
from shelfline.sources.scratch import materialize
from shelfline.sources.updatable import (
    Partitioning,
    UpdatableTable,
    partition_by_id_block,
)

# Marts built only from dimension tables: name -> (id column to partition by, source tables).
_DIMENSION_MARTS = {
    "users": ("user_id", ("app_users",)),
    "stores": ("store_id", ("app_stores",)),
    "routes": ("route_id", ("app_routes", "app_users")),
    "questions": ("question_id", ("app_questions", "catalog_entries")),
    "products": (
        "prod_id",
        ("app_product_questions", "app_questions", "catalog_entries"),
    ),
}
_CONCURRENT_MERGES = 5
_ROW_DELTA_EXPR = "copies_after - copies_before"


def changes_by_key(change_log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``change`` type and the ``old`` and ``new`` row for each run and key in a log."""
    old, new = (
        F.max(when(col(count_column) > 0, struct("*"))).alias(side)
        for side, count_column in (("old", "copies_before"), ("new", "copies_after"))
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        change_log.groupBy("run", *key).agg(old, new).withColumn("change", change_type)
    )


def _get_delivered_ids(
    delivery: Delivery, tables: Sequence[str], column: str
) -> DataFrame:
    return materialize(
        union_by_name(delivery[table].select(column) for table in tables).distinct()
    )


class _GroupedIncrementalMart(IncrementalMart):
    """A mart whose rows depend only on raw rows with the same id, the first column of ``key``."""

    def __init__(self, marts: Marts, mart: str, key: tuple[str, ...], **kwargs):
        partitioning = partition_by_id_block(key[0], marts.settings)
        super().__init__(marts, mart, f"{mart}_merged", partitioning, key=key, **kwargs)
        index_path = marts.warehouse.location(f"{mart}_merged_sources")
        self._index = FileIndex(marts.spark, index_path, partitioning.value)

    def _whole(self, marts: Marts) -> DataFrame:
        self._index.add(marts.raw, self._follows)
        return marts[self.mart]

    def _files_of(self, ids: DataFrame) -> set[str]:
        return self._index.files_near(ids)

    def _affected(
        self, marts: Marts, delivery: Delivery
    ) -> tuple[DataFrame, DataFrame]:
        id_column = self._key[0]
        self._index.add(delivery, self._follows)
        ids = _get_delivered_ids(delivery, self._follows, id_column)
        raw = marts.raw.in_files(self._files_of(ids), id_column).of_ids(ids, id_column)
        return self.table.matching(ids), Marts(raw, marts.settings)[self.mart]


class IncrementalResponses(_GroupedIncrementalMart):
    """Maintains final answers, recomputing every visit that is new or has a new answer."""

    def __init__(self, marts: Marts):
        super().__init__(
            marts,
            "responses",
            (*VISIT_QUESTION_KEY, "resp_id"),
            follows=("app_visits", "app_auto_responses", "app_responses"),
            rests_on=("app_users", "app_questions", "catalog_entries"),
            schema=RESPONSES_SCHEMA,
        )

    def _files_of(self, ids: DataFrame) -> set[str]:
        return self._index.files_near(ids, parent="app_visits")

    def catch_up(self) -> DataFrame:
        return changes_by_key(self.merge_after_first_load(), self._key).select(
            *self._key,
            "change",
            col("old.ultima_respuesta").alias("old_answer"),
            col("new.ultima_respuesta").alias("new_answer"),
            col("old.fuente").alias("old_fuente"),
            col("new.fuente").alias("new_fuente"),
        )


class IncrementalRecognitions(_GroupedIncrementalMart):
    """Maintains detection positions, recomputing every photo that is new or has a new detection."""

    def __init__(self, marts: Marts):
        super().__init__(
            marts,
            "recognitions",
            ("recognition_id", "inference_id"),
            follows=("rec_recognitions", "rec_inferences"),
            schema=RECOGNITIONS_SCHEMA,
        )


class IncrementalImages(IncrementalMart):
    """Deduplicates stored and newly eligible images by URL, keeping the lowest image id.

    Raw images are read only on arrival; those whose visit has not arrived yet are staged in a
    separate table. A duplicate URL can be of any age, so stored URLs and event ids are scanned in
    full, but other columns are read, and files rewritten, only in the affected partitions.
    """

    def __init__(self, marts: Marts):
        super().__init__(
            marts,
            "images",
            "images_merged",
            partition_by_id_block("img_id", marts.settings),
            follows=("app_visits", "app_images", "rec_recognitions"),
            rests_on=("app_users",),
            schema=IMAGES_SCHEMA,
            key=("img_id",),
        )
        staging_partitioning = partition_by_id_block("visit_id", marts.settings)
        staging_schema = RAW_SCHEMAS["app_images"].removesuffix(
            ", received_at timestamp_ntz"
        )
        self._waiting = UpdatableTable(
            marts.warehouse, "images_waiting", staging_schema, staging_partitioning
        )

    def _leave_waiting(self, images: DataFrame, marts: Marts) -> None:
        with_visit_id = filter_not_null(images.filter("is_active"), "visit_id")
        unmatched = materialize(
            anti_join(with_visit_id, marts.raw["app_visits"], "visit_id")
        )
        self._waiting.add_missing(unmatched, ["img_id"])

    def _whole(self, marts: Marts) -> DataFrame:
        self._waiting.overwrite(self._waiting.read().limit(0))
        self._leave_waiting(marts.raw["app_images"], marts)
        return marts.images

    def _admitted(self, marts: Marts, delivery: Delivery) -> DataFrame:
        visit_ids = _get_delivered_ids(
            delivery, ("app_visits", "app_images"), "visit_id"
        )
        filtered_marts = marts.of_visits(visit_ids)
        self._leave_waiting(delivery["app_images"], filtered_marts)
        images = union_by_name(
            [delivery["app_images"], self._waiting.matching(visit_ids)]
        )
        return materialize(unique_images(images, filtered_marts.visits))

    def _affected(
        self, marts: Marts, delivery: Delivery
    ) -> tuple[DataFrame, DataFrame]:
        incoming = self._admitted(marts, delivery)
        stored = self.table.read()
        matches = [
            semi_join(stored, incoming, "original_url", nulls_match=True),
            semi_join(stored, delivery["rec_recognitions"], "event_id"),
        ]
        old = self.table.matching(materialize(union_by_name(matches).select("img_id")))
        candidates = union_by_name([incoming, old.select(*incoming.columns)])
        deduplicated = materialize(
            lowest_id_per_key(candidates, ["original_url"], "img_id")
        )
        recognitions = marts.raw["rec_recognitions"]
        filter_by_event = build_id_filter(
            filter_not_null(deduplicated, "event_id"), "event_id"
        )
        return old, with_recognition_outcome(
            deduplicated, filter_by_event(recognitions)
        )

    def catch_up(self) -> DataFrame:
        return changes_by_key(self.merge_after_first_load(), ["original_url"]).select(
            "new.img_id",
            "original_url",
            "change",
            col("old.img_id").alias("old_img_id"),
            "new.labeled_url",
            "new.is_approved",
        )


class IncrementalVisits(IncrementalMart):
    """Maintains clean visits partitioned by local date, writing only partitions with new visits."""

    def __init__(self, marts: Marts):
        super().__init__(
            marts,
            "visits",
            "visits_by_day",
            Partitioning("visit_date", "date", to_date("created_at_ts")),
            follows=("app_visits",),
            rests_on=("app_users",),
            schema=VISITS_SCHEMA,
            key=("visit_id", "created_at_ts"),
        )

    def _affected(
        self, marts: Marts, delivery: Delivery
    ) -> tuple[DataFrame, DataFrame]:
        visits = clean_visits(delivery["app_visits"], marts.agents, marts.settings)
        visits = materialize(visits.distinct())
        return semi_join(self.table.near(visits), visits, "visit_id"), visits

    def catch_up(self) -> DataFrame:
        changes_by_day = self.merge_after_first_load().groupBy(
            to_date("created_at_ts").alias("visit_date")
        )
        row_deltas = changes_by_day.agg(F.sum(expr(_ROW_DELTA_EXPR)).alias("gained"))
        row_counts = materialize(self.table.partition_sizes("rows_after"))
        rows_before = col("rows_after") - zeroifnull("gained")
        status = when(rows_before == 0, "new").when(col("gained") > 0, "backfilled")
        return lookup(row_counts, row_deltas, "visit_date", nulls_match=True).select(
            "visit_date",
            rows_before.alias("rows_before"),
            "rows_after",
            status.otherwise("untouched").alias("status"),
        )


class IncrementalRefresh:
    """Keeps all nine marts equal to a full rebuild, under the same names as a full refresh.

    Create it once and call ``catch_up`` whenever raw files may have arrived. ``tables`` maps each
    mart name to its ``IncrementalMart``, whose ``log`` records every row added or removed.
    """

    def __init__(self, marts: Marts):
        mart_classes = (
            IncrementalVisits,
            IncrementalImages,
            IncrementalRecognitions,
            IncrementalResponses,
        )
        tables = [mart_class(marts) for mart_class in mart_classes]
        for name, (id_column, source_tables) in _DIMENSION_MARTS.items():
            partitioning = partition_by_id_block(id_column, marts.settings)
            tables.append(
                IncrementalMart(
                    marts, name, f"{name}_merged", partitioning, rests_on=source_tables
                )
            )
        tables.sort(key=lambda table: MART_NAMES.index(table.mart))
        self.tables = {table.mart: table for table in tables}

    def catch_up(self) -> DataFrame:
        """Merge new data and return each mart's total, added and removed row counts.

        No mart is built from another stored mart, so the merges run concurrently.
        """
        with ThreadPoolExecutor(_CONCURRENT_MERGES) as pool:
            return materialize(
                union_by_name(pool.map(_merge_and_report, self.tables.values()))
            )


def _merge_and_report(target: IncrementalMart) -> DataFrame:
    change_log = target.merge()
    stored = target.table.read()
    target.table.warehouse.show_as(target.mart, target.table.short_name, stored.columns)
    report = change_log.select(
        sum_or_zero(greatest(expr(_ROW_DELTA_EXPR), lit(0))).alias("rows_added"),
        sum_or_zero(greatest(-expr(_ROW_DELTA_EXPR), lit(0))).alias("rows_removed"),
    )
    row_count = stored.select(count("*")).scalar().alias("row_count")
    return report.select(lit(target.mart).alias("table_name"), row_count, "*")
