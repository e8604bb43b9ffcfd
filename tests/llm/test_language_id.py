import pytest

from shelfline.llm import jobs
from shelfline.llm.language_id import train_language_models
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    write_parquet_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def models(documents):
    return train_language_models(
        with_conflicting_columns(documents.where("doc_id % 2 = 0"))
    )


def test_identifies_language_of_held_out_documents(spark, small, documents):
    predictions = (
        jobs.language_id(spark, small)
        .join(documents, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert 200 < len(predictions) < 300
    assert (predictions.lang_pred == predictions.lang).mean() > 0.99
    assert predictions.score.between(0, 1).all() and predictions.rejected.mean() < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, tiny, tmp_path):
    masked_lang_expr = "if(crc32(string(doc_id)) % 4 = 2, 'zz', lang) AS lang"
    docs = spark.read.parquet(f"{tiny}/documents.parquet").selectExpr(
        "doc_id", "text", masked_lang_expr
    )
    predictions = jobs.language_id(
        spark, write_parquet_table(docs, tmp_path, "documents")
    )
    assert_same_rows(predictions, collect_sorted_rows(jobs.language_id(spark, tiny)))


def test_scores_are_calibrated_for_similar_languages(spark):
    dialects = {"north": "ta ne ri ko mu", "south": "ne ta ko ri mu"}

    def build_dialect_corpus(seeds):
        north, south = (
            corpus(
                spark,
                [generate_text(f"{name}{seed}", 8, syllables) for seed in seeds],
                name,
            )
            for name, syllables in dialects.items()
        )
        return north.union(south).selectExpr("lang AS doc_id", "text", "lang")

    predictions = (
        train_language_models(build_dialect_corpus(range(3000)))
        .identify(build_dialect_corpus(range(-1000, 0)))
        .toPandas()
    )
    accuracy = (predictions.lang_pred == predictions.doc_id).mean()
    assert 0.6 < accuracy < 0.95 and predictions.score.mean() == pytest.approx(
        accuracy, abs=0.05
    )


def test_unknown_languages_are_rejected(spark, models):
    texts = [
        "Это выдуманный текст на незнакомом языке. " * 3,
        generate_text(0, 100, "kyx zwo ppu jyv"),
    ]
    assert collect_sorted_rows(models.identify(corpus(spark, texts)), "rejected") == [
        (True,),
        (True,),
    ]


def test_only_texts_without_letters_are_undetermined(spark, models):
    texts = [*EDGE_CASE_TEXTS, "́", "𐐀"]
    docs = with_conflicting_columns(corpus(spark, texts))
    predictions = models.identify(docs.union(docs)).collect()
    assert len(predictions) == 2 * len(texts)
    for row in predictions:
        if any(map(str.isalpha, texts[row.doc_id] or "")):
            assert row.lang_pred in models.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_models_too_large_to_broadcast_give_the_same_result(
    documents, models, without_broadcast
):
    expected = collect_sorted_rows(models.identify(documents))
    with without_broadcast():
        assert_same_rows(models.identify(documents), expected)


def test_no_training_data_and_tied_languages(spark):
    docs = corpus(spark, ["ta ne ri"], lang=None)
    empty_models = train_language_models(docs)
    assert collect_sorted_rows(empty_models.identify(docs), "lang_pred", "score") == [
        ("und", 0)
    ]
    assert empty_models.identify(corpus(spark, [])).count() == 0
    tied_docs = corpus(spark, ["ta ne ri"], "b").union(corpus(spark, ["ta ne ri"], "a"))
    assert collect_sorted_rows(
        train_language_models(tied_docs).identify(docs), "lang_pred", "score"
    ) == [("a", 0.5)]
