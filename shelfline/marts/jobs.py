"""Jobs that build a single mart or one of its intermediate steps.

Each ``mart_*`` job overwrites its catalog table, including the schema, and returns the stored
table. To build a mart without writing it, read it from a ``Marts`` object.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfline.marts.graph import Marts, Source, open_marts
from shelfline.marts.responses import (
    filter_eligible_auto_answers,
    get_latest_manual_answers_with_question,
)


def _publish(spark: SparkSession, source: Source, mart_name: str) -> DataFrame:
    marts = open_marts(spark, source)
    return marts.warehouse.publish(mart_name, marts[mart_name])


def mart_users(spark: SparkSession, source: Source) -> DataFrame:
    """Publish active field agents, with their names in title case.

    Overwrites ``users``. Only a plain space counts as a word boundary, and whitespace is preserved.
    """
    return _publish(spark, source, "users")


def mart_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Publish active visits by current and former field agents, with local times and duration.

    Overwrites ``visits``. The duration uses timestamps truncated to seconds and is not validated,
    so it can be zero or negative; it is null if either timestamp is missing.
    """
    return _publish(spark, source, "visits")


def mart_stores(spark: SparkSession, source: Source) -> DataFrame:
    """Publish active stores, with English column names and title-cased text.

    Overwrites ``stores``. Duplicates and invalid coordinates are kept;
    ``duplicate_store_clusters`` and ``store_location_audit`` report them.
    """
    return _publish(spark, source, "stores")


def mart_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Publish each field agent's store assignments.

    Overwrites ``routes`` with the active assignments of current and former agents, whether or not
    the store exists.
    """
    return _publish(spark, source, "routes")


def mart_questions(spark: SparkSession, source: Source) -> DataFrame:
    """Publish active questions, with their task and pack size.

    Overwrites ``questions``. ``presentation`` is parsed from the question text, and is null if the
    text mentions no pack size. An unknown task leaves ``task_name`` null.
    """
    return _publish(spark, source, "questions")


def mart_products(spark: SparkSession, source: Source) -> DataFrame:
    """Publish products, joined to their count questions and the objects they are detected as.

    Overwrites ``products`` with one row per link to an active question and per library object whose
    name exactly matches the product's training name; rows are not deduplicated. The pack size
    defaults to ``Mixto`` if the question mentions none.
    """
    return _publish(spark, source, "products")


def mart_images(spark: SparkSession, source: Source) -> DataFrame:
    """Publish visit images deduplicated by URL, with their scene and recognition outcome.

    Overwrites ``images`` with the active images of clean visits. For deterministic reruns, the
    lowest id is kept per URL, and an upload recognised several times uses its first run.
    """
    return _publish(spark, source, "images")


def mart_recognitions(spark: SparkSession, source: Source) -> DataFrame:
    """Publish every detection with its shelf row and its position in that row.

    Overwrites ``recognitions``. A new row starts where the vertical gap between consecutive box
    centres exceeds the photo's tolerance. Rows are labelled ``r0``, ``r1`` and so on from the top,
    and positions start at 1 on the left. Unparseable boxes sort first, each in its own row.
    """
    return _publish(spark, source, "recognitions")


def mart_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the final answers per visit and question, from the agent or the detector.

    Overwrites ``responses``. ``ultima_respuesta`` is the latest manual answer, or the automatic
    answer for a numeric question with no timestamped manual answer; ``fuente`` records the source.
    Each distinct automatic answer produces a row. ``fecha_respuesta`` is the later of the manual
    answer's timestamp (UTC) and, if there is an automatic answer, the visit's end time (local).
    """
    return _publish(spark, source, "responses")


def shelf_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Overwrite the fact table for shelf reports: one row per visit and positioned detection.

    Each row includes its image, store, agent, date, distribution centre and object name. Uploads
    are deduplicated per visit, even if they were sent or recognised several times.
    """
    marts = open_marts(spark, source)
    return marts.warehouse.publish("shelf_facts", marts.shelf_facts)


def responses_corrected_options(spark: SparkSession, source: Source) -> DataFrame:
    """Return final answers using local timestamps and accent-insensitive equipment keywords.

    Previews the response mart with ``Settings.one_clock`` and ``Settings.fold_accents`` set, so
    both options can be evaluated before they are enabled. Nothing is written.
    """
    marts = open_marts(spark, source)
    return Marts(
        marts.raw, replace(marts.settings, one_clock=True, fold_accents=True)
    ).responses


def eligible_auto_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the automatic answers to active, non-equipment questions in clean visits.

    This is the automatic input to the response mart, before deduplication. ``completed_at`` is
    the visit's local end time.
    """
    marts = open_marts(spark, source)
    auto_answers = marts.raw["app_auto_responses"]
    questions = marts.raw["app_questions"]
    return filter_eligible_auto_answers(
        auto_answers, questions, marts.visits, marts.settings
    )


def latest_user_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest manual answer per visit and known question, with question details.

    This is the manual input to the response mart, before filtering to clean visits. Null
    timestamps are treated as oldest, and the highest id breaks ties.
    """
    raw = open_marts(spark, source).raw
    return get_latest_manual_answers_with_question(
        raw["app_responses"], raw["app_questions"]
    )
