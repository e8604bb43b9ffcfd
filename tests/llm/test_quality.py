import random
import string
from collections import Counter

import pandas as pd
import pytest

from shelfline.llm import jobs, lots
from shelfline.llm.quality import drop_low_quality, evaluate_quality
from shelfline.sources import scratch
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


@pytest.fixture(scope="module")
def verdicts(spark, small):
    return jobs.perplexity_quality(spark, small)


def test_base_counts_match_brute_force(verdicts, documents):
    expected = [
        base_counts(*row) for row in collect_sorted_rows(documents, "doc_id", "text")
    ]
    assert_same_rows(verdicts.select(*BASE_COLUMNS), expected)


def test_rejects_low_quality_and_keeps_clean_documents(verdicts, small):
    results = verdicts.toPandas().merge(pd.read_parquet(f"{small}/labels.parquet"))
    assert not results[results.base_failed].kept.any()
    retention_rates = results[~results.base_failed].groupby("quality").kept.mean()
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.99


def test_model_too_large_to_broadcast_gives_the_same_result(
    documents, verdicts, without_broadcast
):
    with without_broadcast():
        assert_same_rows(evaluate_quality(documents), collect_sorted_rows(verdicts))


def test_sharded_model_shuffles_only_unresolved_terms_and_no_text(
    spark, without_broadcast, monkeypatch
):
    docs = corpus(
        spark, [*EDGE_CASE_TEXTS, *(generate_text(seed, 200) for seed in range(60))]
    )
    expected = collect_sorted_rows(evaluate_quality(docs))
    shuffle_stats, original_answer = [], lots.answer

    def answer_spy(df, stats_fn):
        shuffle_stats.append(
            (df.columns, *df.selectExpr("max(step)", "sum(terms)").first())
        )
        return original_answer(df, stats_fn)

    monkeypatch.setattr(lots, "answer", answer_spy)
    with without_broadcast():
        results = evaluate_quality(docs)
    assert_same_rows(results, expected)
    total_words = results.selectExpr("sum(n_words)").first()[0]
    for order in (1, 2, 3):
        assert (
            0
            < sum(num_terms for _, step, num_terms in shuffle_stats if step == order)
            < total_words
        )
    assert not any("text" in columns for columns, *_ in shuffle_stats)


def test_peak_model_disk_usage_is_below_corpus_size(spark, tmp_path, monkeypatch):
    texts = [
        generate_text(seed, 2000, "ta ne ri ko mu sa le vi do ga zo pi wu be")
        for seed in range(100)
    ]
    scratch_sizes = []
    original_parquet = type(spark.range(0).write).parquet

    def parquet_spy(*args):
        original_parquet(*args)
        scratch_sizes.append(
            sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        )

    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    monkeypatch.setattr(type(spark.range(0).write), "parquet", parquet_spy)
    assert evaluate_quality(corpus(spark, texts)).where("kept").count() == len(texts)
    assert 0 < max(scratch_sizes) < sum(map(len, texts))
    assert not spark.catalog.listTables(pattern="shelfline_lots_*")


def test_min_and_max_perplexity_bounds_apply_per_language(spark):
    rng = random.Random(0)
    noise = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(80)
    )
    # Synthetic boilerplate, used both as a shared footer and as a standalone document.
    footer = " ".join(f"notice{number}" for number in range(50))
    texts = [noise, footer, generate_text(0, 200, "zo pi wu"), generate_text(1, 200)]
    texts += [f"{generate_text(seed, 400)} {footer}" for seed in range(2, 90)]
    rows = [(index, text, "xx", None, None) for index, text in enumerate(texts)]
    rows += [
        (100 + seed, generate_text(seed, 70, "zo pi wu be fa"), None, None, None)
        for seed in range(40)
    ]
    results = {
        row.doc_id: row
        for row in evaluate_quality(frame(spark, DOCUMENT_SCHEMA, rows)).collect()
    }
    assert [doc_id for doc_id in sorted(results) if not results[doc_id].kept] == [
        0,
        1,
        2,
    ]
    assert results[0].perplexity > results[0].max_perplexity < results[2].perplexity
    assert results[1].perplexity < results[1].min_perplexity
    assert results[100].max_perplexity != results[0].max_perplexity


def test_shuffled_rare_words_are_rejected(spark):
    rng = random.Random(0)
    # Synthetic fixed phrases in which every word has a relative frequency below 1/2000.
    phrases = [
        [f"w{phrase_id}x{position}" for position in range(4)]
        for phrase_id in range(1000)
    ]
    texts = [sum(rng.sample(phrases, 25), []) for _ in range(400)]
    shuffled = [rng.sample(words, len(words)) for words in texts[:5]]
    results = evaluate_quality(
        corpus(spark, [" ".join(words) for words in shuffled + texts])
    )
    assert collect_sorted_rows(results.where("NOT kept"), "doc_id") == [
        (doc_id,) for doc_id in range(5)
    ]


@pytest.mark.parametrize("copies", [25, 100])
def test_heavily_duplicated_text_causes_no_rejections(spark, copies):
    duplicated_text = " ".join(f"saying{number}" for number in range(80))
    docs = corpus(
        spark,
        [duplicated_text] * copies + [generate_text(seed, 80) for seed in range(200)],
    )
    assert evaluate_quality(docs).where("NOT kept").isEmpty()


@pytest.mark.parametrize("edits", [0, 2], ids=["exact copies", "near copies"])
def test_large_duplicate_clusters_do_not_skew_perplexity_bounds(spark, edits):
    rng = random.Random(0)
    # Synthetic noise and edits. Each language's duplicates make up a third of all rows.
    noise = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(80)
    )
    rows = [(noise, "large"), (noise, "small")]
    for lang, num_docs in {"large": 240, "small": 58}.items():
        rows += [(generate_text(seed, 120), lang) for seed in range(num_docs)]
        for copy_index in range(300):
            words = generate_text(1000, 120).split()
            for position in rng.sample(range(len(words)), edits):
                words[position] = f"edit{copy_index}"
            rows.append((" ".join(words), lang))
    docs = frame(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, *row, None, None) for doc_id, row in enumerate(rows)],
    )
    results = evaluate_quality(docs).toPandas()
    assert len(results) == 900 and sorted(results[~results.kept].doc_id) == [0, 1]


def test_single_near_duplicate_pair_is_left_for_deduplication(spark):
    shared_prefix = " ".join(f"saying{number}" for number in range(300))
    texts = [
        f"{shared_prefix} one",
        f"{shared_prefix} two",
        *(generate_text(seed, 80) for seed in range(200)),
    ]
    assert evaluate_quality(corpus(spark, texts)).where("NOT kept").isEmpty()


@pytest.mark.parametrize(
    "texts",
    [
        [],
        EDGE_CASE_TEXTS,
        [*EDGE_CASE_TEXTS, "a b c d a b c", generate_text(0, 300_000)],
    ],
)
def test_handles_edge_case_corpora(spark, texts):
    results = evaluate_quality(with_conflicting_columns(corpus(spark, texts)))
    assert_same_rows(
        results.select(*BASE_COLUMNS), [base_counts(*row) for row in enumerate(texts)]
    )
    assert results.where(
        "(n_words = 0) <> (perplexity IS NULL) OR kept IS NULL"
    ).isEmpty()


def test_rows_with_duplicate_ids_are_filtered_independently(spark):
    valid_text = generate_text(0, 100)
    rows = [
        (doc_id, text, "xx", None, None)
        for doc_id in (1, None)
        for text in (valid_text, valid_text, "no", None)
    ]
    docs = with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, rows))
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert (
        collect_sorted_rows(filtered, "doc_id", "text")
        == [(1, valid_text)] * 2 + [(None, valid_text)] * 2
    )
