import numpy as np
import pandas as pd
import pytest

from shelfline.llm import jobs, noisy_or
from shelfline.llm.toxicity import TrainingLimits, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    write_parquet_table,
    with_conflicting_columns,
)
from tests.support import area_under_roc, frame, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Three inflections of a made-up insult.
INSULTS = ["Du grobzakel", "Ihr grobzaken", "So grobzakig"]


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        f"{generate_text(n, 30)}. {INSULTS[n % 3] if n % 5 == 0 else ''}. {generate_text(-n, 30)}"
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [(0, 0), (None, 1), (1, None)]
    return with_conflicting_columns(corpus(spark, texts)), frame(
        spark, LABELS_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity_model(*labelled)


def test_holdout_auc_recall_and_false_positive_rate_meet_thresholds(spark, data_root):
    folder = data_root / "sf0.1"
    scores = jobs.toxicity_scores(spark, str(folder)).drop("offending").toPandas()
    holdout = scores[scores.held_out].merge(pd.read_parquet(folder / "labels.parquet"))
    assert area_under_roc(holdout.toxic, holdout.score) > 0.95
    assert holdout[holdout.toxic == 1].predicted.mean() > 0.8
    assert holdout[holdout.toxic == 0].predicted.mean() < 0.01


def test_holdout_labels_do_not_leak_into_training(spark, tiny, tmp_path):
    flip_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = spark.read.parquet(f"{tiny}/labels.parquet").selectExpr(
        "doc_id", flip_expr
    )
    write_parquet_table(
        spark.read.parquet(f"{tiny}/documents.parquet"), tmp_path, "documents"
    )
    results = (
        jobs.toxicity_scores(spark, folder)
        for folder in (tiny, write_parquet_table(labels_df, tmp_path, "labels"))
    )
    original_scores, new_scores = (
        collect_sorted_rows(df, "doc_id", "score") for df in results
    )
    assert original_scores == new_scores


def test_locates_offending_sentence_in_long_text(spark, model):
    clean_text = "Ünï 😀 " + generate_text(1000, 100_000)
    toxic_text = f"{clean_text}!\nWelch GROBZAKEREI? {generate_text(1001, 50)}"
    clean_row, toxic_row = sorted(
        model.score(corpus(spark, [clean_text, toxic_text])).collect()
    )
    assert clean_row.offending == [] and toxic_row.score > clean_row.score
    assert [toxic_text[span.start : span.end] for span in toxic_row.offending] == [
        "Welch GROBZAKEREI"
    ]


def test_edge_case_and_duplicate_rows_score_low(spark, model):
    docs_df = with_conflicting_columns(corpus(spark, EDGE_CASE_TEXTS))
    scores = model.score(docs_df.union(docs_df)).collect()
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 <= row.score < 0.1 and row.offending == [] for row in scores)
    assert model.score(corpus(spark, [])).count() == 0


def test_model_learns_under_tight_training_limits(spark, labelled):
    limits = TrainingLimits(examples_per_class=40, features=5, occurrences=200)
    scores_df = train_toxicity_model(*labelled, limits=limits).score(
        corpus(spark, ["ta ne", *INSULTS])
    )
    assert [
        score > 0.5 for _, score in collect_sorted_rows(scores_df, "doc_id", "score")
    ] == [False] + [True] * 3


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_training_with_empty_or_single_class_labels(spark, labels):
    docs_df = corpus(spark, [None, "ta ne"])
    scores_df = train_toxicity_model(
        docs_df, frame(spark, LABELS_SCHEMA, labels)
    ).score(docs_df)
    assert all(0 < score < 0.5 for (score,) in collect_sorted_rows(scores_df, "score"))


def test_noisy_or_gradient_matches_finite_differences():
    bags = noisy_or.Bags(
        *map(
            np.array,
            ([True, False], [1, 2], [3, 0], [0, 0, 1], [0, 1, 1, 2], [0, 0, 1, 1]),
        )
    )

    def loss(parameters):
        a, b, bias, leak = parameters
        negative_probs = 1 / (
            1 + np.exp([leak, bias, bias + a, bias + a + b, bias + b])
        )
        p_first_negative = negative_probs[[0, 1, 1, 1, 2, 3]].prod()
        p_second_negative = negative_probs[[0, 4]].prod()
        return -np.log(1 - p_first_negative) - 2 * np.log(p_second_negative)

    params = np.array([0.7, 1.1, -2.0, -3.0])
    numerical_gradient = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in np.eye(4) * 1e-6
    ]
    assert noisy_or._compute_gradient(bags, params) == pytest.approx(
        numerical_gradient, rel=1e-5
    )
