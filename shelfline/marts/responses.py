"""Build final answers by merging automatic answers from photos with agents' manual answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lower, struct, when

from shelfline.functions.clock import to_local
from shelfline.functions.text import contains_any_keyword, strip_accents
from shelfline.operators.joins import semi_join, lookup, union_by_name, filter_not_null
from shelfline.operators.picks import last_per_key
from shelfline.operators.scans import Scan, apply_per_group
from shelfline.settings import Settings

# Keywords that identify questions about equipment, which the detector cannot count.
EQUIPMENT_KEYWORDS = ("puertas", "rack", "carriles", "gondola")
NUMERIC_TYPE = "Number"

VISIT_KEY = ["visit_id"]
VISIT_QUESTION_KEY = ["visit_id", "question_id"]
MANUAL_ANSWER_ORDER = ["created_at", "resp_id"]
QUESTION_DETAIL_COLUMNS = ["task_id", "question_text", "question_type"]

RESPONSES_SCHEMA = (
    "visit_id bigint, user_id bigint, store_id bigint, resp_id bigint, task_id bigint,"
    " task_name string, question_id bigint, question_type string, question_text string,"
    " ultima_respuesta string, fuente string, fecha_respuesta timestamp_ntz"
)


def is_numeric_question() -> Column:
    return col("question_type") == NUMERIC_TYPE


def excludes_auto_answers(settings: Settings) -> Column:
    """Return whether ``question_text`` is null or contains an equipment keyword."""
    text = col("question_text")
    search_text = strip_accents(lower(text)) if settings.fold_accents else text
    return text.isNull() | contains_any_keyword(search_text, EQUIPMENT_KEYWORDS)


def filter_auto_answerable(questions: DataFrame, settings: Settings) -> DataFrame:
    return questions.filter(col("is_active") & ~excludes_auto_answers(settings))


def filter_eligible_auto_answers(
    auto_answers: DataFrame, questions: DataFrame, visits: DataFrame, settings: Settings
) -> DataFrame:
    """Return the automatic answers eligible to become final answers, including duplicates."""
    eligible_questions = filter_auto_answerable(questions, settings).select(
        "question_id", *QUESTION_DETAIL_COLUMNS
    )
    visit_end_times = visits.select(
        "visit_id", col("completed_at_ts").alias("completed_at")
    )
    eligible_answers = lookup(
        lookup(auto_answers, eligible_questions, "question_id", "inner"),
        visit_end_times,
        "visit_id",
        "inner",
    )
    return eligible_answers.select(
        *VISIT_QUESTION_KEY,
        "answer",
        "completed_at",
        *QUESTION_DETAIL_COLUMNS,
        col("aut_resp_id").alias("resp_id")
    )


def get_latest_manual_answers(manual_answers: DataFrame) -> DataFrame:
    """Return the latest manual answer per visit and question, by device timestamp and then id."""
    return last_per_key(
        manual_answers.select(*VISIT_QUESTION_KEY, "resp_id", "created_at", "value"),
        VISIT_QUESTION_KEY,
        MANUAL_ANSWER_ORDER,
    )


def get_latest_manual_answers_with_question(
    manual_answers: DataFrame, questions: DataFrame
) -> DataFrame:
    question_details = questions.select("question_id", *QUESTION_DETAIL_COLUMNS)
    return lookup(
        get_latest_manual_answers(manual_answers),
        question_details,
        "question_id",
        "inner",
    ).select(
        *VISIT_QUESTION_KEY, "created_at", "value", *QUESTION_DETAIL_COLUMNS, "resp_id"
    )


def _pair_auto_and_manual_answers(answers: DataFrame, scan: Scan) -> DataFrame:
    """Pair each distinct automatic answer with the latest manual one, which is kept if unmatched.

    Manual rows have a null ``aut_resp_id``, so a single aggregation both deduplicates automatic
    answers and finds the latest manual answer. This replaces a full outer join, for which Spark
    cannot split skewed partitions.
    """
    deduplicated = answers.groupBy(*VISIT_QUESTION_KEY, "aut_resp_id").agg(
        F.max("answer").alias("answer"), F.max("entry").alias("entry")
    )
    paired = scan.totals(
        deduplicated,
        VISIT_QUESTION_KEY,
        typed=F.max("entry"),
        last_auto_id=F.max("aut_resp_id"),
    )
    return paired.filter(col("aut_resp_id").isNotNull() | col("last_auto_id").isNull())


def clean_responses(
    auto_answers: DataFrame,
    manual_answers: DataFrame,
    questions: DataFrame,
    tasks: DataFrame,
    visits: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the final answers for clean visits and questions that belong to a known task.

    The manual answer takes precedence, except for numeric questions with no timestamped manual
    answer. If the selected source has no answer, the result is null; there is no fallback.
    ``resp_id`` is the automatic answer's id whenever one exists.
    """
    eligible_answers = semi_join(
        auto_answers, filter_auto_answerable(questions, settings), "question_id"
    )
    answer_sources = [
        eligible_answers.select(*VISIT_QUESTION_KEY, "aut_resp_id", "answer"),
        manual_answers.select(
            *VISIT_QUESTION_KEY, struct(*MANUAL_ANSWER_ORDER, "value").alias("entry")
        ),
    ]

    def pair_and_join_visits(answers: DataFrame, scan: Scan) -> DataFrame:
        return scan.attach(
            _pair_auto_and_manual_answers(answers, scan), visits, VISIT_KEY, "inner"
        )

    visit_ids = filter_not_null(
        auto_answers.select(*VISIT_KEY).union(manual_answers.select(*VISIT_KEY)),
        *VISIT_KEY
    )
    paired = apply_per_group(
        filter_not_null(union_by_name(answer_sources), *VISIT_QUESTION_KEY),
        VISIT_KEY,
        pair_and_join_visits,
        sized_by=visit_ids,
    )
    question_details = questions.select("question_id", *QUESTION_DETAIL_COLUMNS).join(
        tasks, "task_id"
    )
    enriched = lookup(paired, question_details, "question_id", "inner")

    manual_timestamp = col("typed.created_at")
    if settings.one_clock:
        manual_timestamp = to_local(manual_timestamp, settings.hours_behind_utc)
    auto_timestamp = when(col("aut_resp_id").isNotNull(), col("completed_at_ts"))
    use_auto_answer = is_numeric_question() & manual_timestamp.isNull()
    answer = when(use_auto_answer, col("answer")).otherwise(col("typed.value"))
    return enriched.select(
        "visit_id",
        "user_id",
        "store_id",
        coalesce("aut_resp_id", "typed.resp_id").alias("resp_id"),
        "task_id",
        "task_name",
        "question_id",
        "question_type",
        "question_text",
        answer.alias("ultima_respuesta"),
        when(use_auto_answer, "auto").otherwise("user").alias("fuente"),
        greatest(auto_timestamp, manual_timestamp).alias("fecha_respuesta"),
    )
