"""Export each visit as a nested JSON document.

Each document is a single row, so it must fit in one task's memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    lit,
    sort_array,
    struct,
    substring,
)

from shelfline.marts.graph import Marts
from shelfline.operators.joins import lookup
from shelfline.sources.files import escape_glob
from shelfline.sources.partitions import overwrite_partitions, partition_folder

_VISIT_FIELDS = ("visit_id", "user_id", "created_at_ts")
# By default Spark omits null fields and truncates timestamps to milliseconds.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}


def _collect_sorted(sort_cols: list[Column | str], *fields: Column | str) -> Column:
    entries = collect_list(struct(*sort_cols, struct(*fields).alias("entry")))
    return sort_array(entries)["entry"]


def _coalesce_to_empty_array(col_name: str) -> Column:
    return coalesce(col_name, array()).alias(col_name)


def build_visit_documents(marts: Marts) -> DataFrame:
    """Build one row per clean visit, with its store and sorted arrays of images and answers."""
    shelf_order = [substring("shelf_row", 2, 20).cast("long"), "shelf_position"]
    sorted_detections = _collect_sorted(
        shelf_order, "inference_id", "library_object_id", "shelf_row", "shelf_position"
    )
    detections_df = marts.shelf_facts.groupBy("img_id").agg(
        sorted_detections.alias("detections")
    )
    image_fields = (
        "img_id",
        "original_url",
        "labeled_url",
        "is_approved",
        _coalesce_to_empty_array("detections"),
    )
    images_by_visit = marts.images.join(detections_df, "img_id", "left").groupBy(
        "visit_id"
    )
    answer_keys = ["question_id", "resp_id"]
    answers_by_visit = marts.responses.groupBy("visit_id")
    store_struct = struct("store_id", "client_name", "cedi").alias("store")
    return (
        lookup(marts.visits, marts.stores.select("store_id", store_struct), "store_id")
        .join(
            images_by_visit.agg(
                _collect_sorted(["img_id"], *image_fields).alias("images")
            ),
            "visit_id",
            "left",
        )
        .join(
            answers_by_visit.agg(
                _collect_sorted(
                    answer_keys, *answer_keys, "ultima_respuesta", "fuente"
                ).alias("answers")
            ),
            "visit_id",
            "left",
        )
        .select(
            *_VISIT_FIELDS,
            "store",
            _coalesce_to_empty_array("images"),
            _coalesce_to_empty_array("answers")
        )
    )


def export_json(documents_df: DataFrame, folder: str, kind: str) -> DataFrame:
    """Atomically overwrite the JSON Lines in ``<folder>/kind=<kind>`` and read them back."""
    output_df = documents_df.withColumn("kind", lit(kind))
    overwrite_partitions(output_df, folder, "kind", [kind], "json", **_JSON_OPTIONS)
    reader = documents_df.sparkSession.read.schema(documents_df.schema).options(
        **_JSON_OPTIONS
    )
    return reader.json(
        escape_glob(partition_folder(folder, "kind", kind)), mode="FAILFAST"
    )
