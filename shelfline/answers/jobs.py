"""Reports on manual answers from agents and automatic answers from the detector."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.answers import history, plausibility
from shelfline.marts.graph import Source, open_marts


def task_completion(spark: SparkSession, source: Source) -> DataFrame:
    """Report task completion rates and the number of automatically answered questions.

    Returns one row per visit and task with a final answer. Only the task's active questions with a
    non-blank answer count as answered, and each is counted once.
    """
    marts = open_marts(spark, source)
    return plausibility.completion(marts.responses, marts.raw["app_questions"])


def auto_user_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Report the agreement rate and numeric error between detector and agent for each question.

    Compares the latest automatic and manual answers wherever a visit in the mart has both. Answers
    agree if they are equal as whole numbers or as trimmed, case-insensitive text. A positive
    ``mean_error`` means that the detector's count is higher.
    """
    marts = open_marts(spark, source)
    raw = marts.raw
    return plausibility.agreement(
        raw["app_auto_responses"],
        raw["app_responses"],
        raw["app_questions"],
        marts.visits,
    )


def facings_answer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each final facings answer with the facings detected in the same visit's photos.

    Covers whole-number answers to questions about detectable products. A positive ``difference``
    means that more facings were reported than detected.
    """
    marts = open_marts(spark, source)
    return plausibility.reconcile_facings(
        marts.responses, marts.sightings, marts.products
    )


def numeric_answer_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find answers to numeric questions that are outliers or are not whole numbers.

    An answer is an ``outlier`` if it is more than ten median absolute deviations (MAD), and more
    than ten units, from its question's median. It is ``not_whole`` unless it consists of one to
    nine digits.
    """
    return plausibility.find_outliers(open_marts(spark, source).responses)


def answer_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise manual answers entered more than once, which the final answers do not reveal.

    Returns one row per visit and question, with the number of versions and value changes, the first
    and last values, and the elapsed seconds. Duplicate entries are counted once.
    """
    return history.summarise_revisions(open_marts(spark, source).raw["app_responses"])


def store_latest_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's latest final answer to every question.

    Null answers are ignored, and answers without a timestamp are treated as the oldest.
    ``answered_visits`` is the number of visits that answered the question.
    """
    return history.build_store_profiles(open_marts(spark, source).responses)


def store_answer_history(spark: SparkSession, source: Source) -> DataFrame:
    """Overwrite the SCD Type 2 history table of each store's answers.

    Writes one row per run of consecutive equal answers to a question, numbered by ``version``.
    ``valid_to`` is the start of the next version, or null for the current one.
    """
    marts = open_marts(spark, source)
    return marts.warehouse.publish(
        "store_answer_history", history.build_answer_periods(marts.responses)
    )
