import re
from collections import Counter

import pytest

import corpus_pipeline
from shelfline.llm import lots
from shelfline.llm.bpe import BytePairTokenizer
from shelfline.llm.jaccard import JaccardRule
from shelfline.llm.tasks import checkpoint_to_storage
from shelfline.sources import scratch
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_jaccard import brute_force_clusters
from tests.support import frame, collect_sorted_rows


def stage_results(spark, docs, folder):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_to_storage(stage(spark, results[-1], folder)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_transforms_the_corpus(spark, small, documents):
    results = stage_results(spark, documents, small)
    filtered, deduplicated, redacted, mixed = (
        collect_sorted_rows(result, "doc_id", "text") for result in results[:-1]
    )
    assert 0.75 * documents.count() < len(filtered) < 0.9 * documents.count()

    representative_ids = {
        component_id
        for _, _, component_id, _ in brute_force_clusters(filtered, JaccardRule(5, 0.8))
    }
    assert (
        deduplicated
        == [row for row in filtered if row[0] in representative_ids]
        != filtered
    )

    secret_pattern = re.compile("[0-9a-f]{24,}")
    assert (
        redacted
        == [
            (doc_id, secret_pattern.sub("[REDACTED]", text))
            for doc_id, text in deduplicated
        ]
        != deduplicated
    )
    assert results[2].filter("n_chars <> length(text)").isEmpty()

    assert set(mixed) < set(redacted) and 1 < max(Counter(mixed).values()) <= 3

    decoded = BytePairTokenizer.from_file(spark).decode("token_ids").cast("string")
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, small).select("doc_id", decoded))
        == mixed
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_case_rows(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 100), generate_text(1, 100)]
    rows = [
        (n if n % 3 else None, text, None, None, None) for n, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, rows * 2))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert result.count() == {"quality_rules": 4, "jaccard_join": 14}.get(name, 22)
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes


def test_quality_stage_cleans_up_model_files(spark, tmp_path, monkeypatch):
    rows = [(seed, generate_text(seed, 2000), "xx", None, None) for seed in range(100)]
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    filtered = corpus_pipeline.filter_quality(
        spark, frame(spark, DOCUMENT_SCHEMA, rows), ""
    )
    assert filtered.count() == len(rows)
    scratch_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < scratch_bytes < sum(len(row[1]) for row in rows) / 4


def test_quality_stage_limits_disk_usage_for_short_texts(spark, tmp_path, monkeypatch):
    texts = [generate_text(seed, 70) for seed in range(3000)]
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    assert corpus_pipeline.filter_quality(
        spark, corpus(spark, texts), ""
    ).count() == len(texts)
    scratch_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < scratch_bytes < sum(map(len, texts)) * 2 / 3


def test_quality_stage_shuffles_bigrams_in_small_batches(
    spark, without_broadcast, monkeypatch
):
    docs = corpus(spark, [generate_text(seed, 500) for seed in range(60)])
    shuffled_counts, original_answer = [], lots.answer

    def answer_spy(df, stats_fn):
        shuffled_counts.append(
            df.filter("step = 2").selectExpr("sum(terms)").first()[0] or 0
        )
        return original_answer(df, stats_fn)

    monkeypatch.setattr(lots, "answer", answer_spy)
    with without_broadcast():
        assert corpus_pipeline.filter_quality(spark, docs, "").count() == 60
    assert 0 < max(shuffled_counts) < sum(shuffled_counts) / 4


def test_pipeline_handles_empty_corpus(spark):
    assert stage_results(spark, frame(spark, DOCUMENT_SCHEMA, []), "")[-1].isEmpty()
