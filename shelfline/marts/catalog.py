"""Catalog tables: tasks, questions, products and the detector's library objects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfline.functions.text import default_if_blank, label_by_keyword

# The column that identifies the detected object.
OBJECT_ID = "library_object_id"

# Pack sizes by keyword in the question text; the first match wins.
FAMILY_PACK = "Familiares"
SINGLE_SERVE = "Personales"
MIXED = "Mixto"
PACK_SIZE_KEYWORDS = {"familiar": FAMILY_PACK, "personal": SINGLE_SERVE}


def _entries(
    catalog: DataFrame, kind: str, id_column: str, name_column: str
) -> DataFrame:
    entries = catalog.filter(col("kind") == kind).drop("kind")
    return entries.withColumnsRenamed({"entry_id": id_column, "name": name_column})


def get_tasks(catalog: DataFrame) -> DataFrame:
    return _entries(catalog, "task", "task_id", "task_name").select(
        "task_id", "task_name"
    )


def get_products(catalog: DataFrame) -> DataFrame:
    """Return products with the library object name used as each one's training label."""
    return _entries(catalog, "product", "prod_id", "display_name").select(
        "prod_id", "display_name", col("train_name").alias("object_name")
    )


def get_library_objects(catalog: DataFrame) -> DataFrame:
    columns = ("library_object_id", "object_name")
    return _entries(catalog, "library_object", *columns).select(*columns)


def clean_questions(questions: DataFrame, tasks: DataFrame) -> DataFrame:
    pack_size = label_by_keyword(col("question_text"), PACK_SIZE_KEYWORDS)
    active_questions = questions.filter("is_active").join(tasks, "task_id", "left")
    return active_questions.select(
        "question_id",
        "question_text",
        "question_category",
        "task_name",
        "question_level",
        pack_size.alias("presentation"),
    )


def clean_products(
    catalog: DataFrame, links: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return one row per product link to a cleaned question and library object matched by name."""
    product_questions = links.join(questions, "question_id").join(
        get_products(catalog), "prod_id"
    )
    return product_questions.join(
        get_library_objects(catalog), "object_name", "left"
    ).select(
        "prod_id",
        "question_id",
        "library_object_id",
        "display_name",
        "question_level",
        "task_name",
        default_if_blank(col("presentation"), MIXED).alias("presentation"),
    )
