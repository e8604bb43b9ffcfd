"""Jobs that export the marts for dashboards and the web app."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.exports.documents import export_json, build_visit_documents
from shelfline.exports.star import publish_star
from shelfline.marts.graph import Source, open_marts


def report_star_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Publish fact and dimension tables for dashboards, ensuring that joins drop no rows.

    Overwrites ``fact_visits``, ``fact_answers`` and ``fact_facings``, and ``dim_store``,
    ``dim_agent``, ``dim_question`` and ``dim_object``. Returns one row per dimension member with
    its row count in each fact table. A member is ``listed`` in a mart, ``inferred`` from a fact
    (such as a closed store), or the ``unknown`` member that all null foreign keys map to.
    """
    marts = open_marts(spark, source)
    marts.compute_once("visits")
    return publish_star(marts)


def visit_documents_export(spark: SparkSession, source: Source) -> DataFrame:
    """Export each clean visit as a JSON document with its store, images, detections and answers.

    Overwrites ``documents/kind=visit`` in the warehouse location and returns the documents as read
    back. Images are sorted by id, detections from the top left, and answers by question.
    """
    marts = open_marts(spark, source)
    marts.compute_once("visits")
    marts.compute_once("unique_images")
    return export_json(
        build_visit_documents(marts), marts.warehouse.location("documents"), "visit"
    )
