import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import jaccard, jobs, prefix_tree, shingles
from shelfline.llm.jaccard import JaccardRule, drop_near_duplicates, jaccard_groups
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    assert_same_rows,
    frame,
    reference_connected_components,
    collect_sorted_rows,
)


def shingle_set(text, size):
    words = words_of(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def meets_jaccard_threshold(a, b, threshold):
    min_size, max_size = sorted((len(a), len(b)))
    if (
        not min_size
        or min_size * threshold.denominator < max_size * threshold.numerator
    ):
        return False
    return (overlap := len(a & b)) >= threshold * (min_size + max_size - overlap)


def brute_force_clusters(docs, rule):
    shingle_sets = {
        doc_id: shingle_set(text, rule.shingle_words) for doc_id, text in docs
    }
    threshold = rule.ratio
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], threshold)
    ]
    component_ids = reference_connected_components(edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids.get(doc_id, doc_id),
            degrees[doc_id],
        )
        for doc_id in shingle_sets
    ]


def generate_near_duplicates(seed, num_variants, num_words):
    """Generate a base text and variants, each a small random edit of an earlier text.

    The resulting similarity graph contains both chains and dense clusters.
    """
    rng = random.Random(seed)
    variants = [generate_text(seed, num_words).split()]
    for _ in range(num_variants):
        words, start = list(rng.choice(variants)), rng.randrange(num_words)
        words[start : start + rng.randrange(3)] = generate_text(
            rng.random(), rng.randrange(3)
        ).split()
        variants.append(words)
    return [" ".join(words) for words in variants]


def test_sample_corpus_matches_brute_force(spark, small, documents):
    expected = brute_force_clusters(
        collect_sorted_rows(documents, "doc_id", "text"), JaccardRule(3, 0.9)
    )
    assert_same_rows(jobs.jaccard_join(spark, small), expected)


@pytest.mark.parametrize(
    "rule", [JaccardRule(3, 0.9), JaccardRule(5, 0.8, 2000), JaccardRule(1, 0.5, 3000)]
)
def test_large_near_duplicate_clusters_match_brute_force(spark, rule, monkeypatch):
    monkeypatch.setattr(shingles, "_SHINGLES_AT_ONCE", 3000)
    texts = (
        generate_near_duplicates(1, 250, 120)
        + generate_near_duplicates(2, 60, 12)
        + generate_near_duplicates(3, 3, 20_000)
    )
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Ab C",
        "aB\tc",
        "É",
        "é",
        *(generate_text(seed, 50) for seed in range(30)),
    ]
    random.Random(0).shuffle(texts)
    docs = with_conflicting_columns(corpus(spark, texts)).repartition(5)
    expected = brute_force_clusters(enumerate(texts), rule)
    assert_same_rows(jaccard_groups(docs, rule), expected)
    assert_same_rows(
        jaccard_groups(docs, rule, count_links=False), [row[:3] for row in expected]
    )


@pytest.fixture
def sent(monkeypatch):
    """Capture the DataFrames of shingle sets that are sent to tasks for comparison."""
    captured_dfs = []
    original_join = jaccard._join_cells
    monkeypatch.setattr(
        jaccard,
        "_join_cells",
        lambda cells, *args: captured_dfs.append(cells) or original_join(cells, *args),
    )
    return captured_dfs


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` random words with tokens unique to the seed and position."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def test_edge_counting_in_dense_cluster_scales_linearly(spark, sent):
    text = generate_text(0, 300)
    docs = corpus(
        spark,
        [text, text, *(replace_random_words(text, seed, 1) for seed in range(1998))],
    )
    clusters = jaccard_groups(docs, JaccardRule(piece_shingles=7000))
    assert collect_sorted_rows(clusters.groupBy("component_id", "n_links").count()) == [
        (0, 1999, 2000)
    ]
    assert sum(cells.count() for cells in sent) < 10 * 2000


def test_cluster_with_varying_similarity_matches_brute_force(spark):
    text = generate_text(0, 120)
    rule = JaccardRule(3, 0.8, 3000)
    texts = [
        replace_random_words(text, seed % 350, (1, 1, 2, 2, 3, 4, 6)[seed % 7])
        for seed in range(400)
    ]
    expected = brute_force_clusters(enumerate(texts), rule)
    assert_same_rows(jaccard_groups(corpus(spark, texts), rule), expected)


def test_deduplication_of_dense_cluster_scales_linearly(spark, sent):
    docs = corpus(spark, [f"{generate_text(0, 100)} number{n}" for n in range(2000)])
    deduplicated = drop_near_duplicates(docs, JaccardRule(piece_shingles=3000))
    assert collect_sorted_rows(deduplicated, "doc_id") == [(0,)]
    assert sum(cells.count() for cells in sent) < 3 * 2000
    assert (
        sent[0]
        .groupBy("first_piece", "second_piece")
        .count()
        .filter("count > 80")
        .isEmpty()
    )


def test_threshold_is_inclusive_and_exact(spark):
    texts = [" ".join(map(str, range(size))) for size in (9, 10, 89, 100)]
    clusters = jaccard_groups(corpus(spark, texts), JaccardRule(1, 0.9))
    assert collect_sorted_rows(clusters) == [
        (0, 9, 0, 1),
        (1, 10, 0, 1),
        (2, 89, 2, 0),
        (3, 100, 3, 0),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpora_without_words(spark, texts):
    assert collect_sorted_rows(jaccard_groups(corpus(spark, texts))) == [
        (doc_id, 0, doc_id, 0) for doc_id in range(len(texts))
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a = generate_text(0, 200)
    text_b = generate_text(1, 200)
    text_c = generate_text(2, 200)
    rows = [
        (5, text_a),
        (3, text_a + " end"),
        (3, text_a + " end"),
        (None, text_a),
        (5, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (7, None), (8, "")]
    docs = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, [(*row, None, None, None) for row in rows])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(3, text_a + " end"), (5, text_b), (7, None), (8, ""), (None, text_c)]
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=12), st.data()
)
def test_prefix_tree_yields_each_similar_pair_once(block_sets, data):
    sets = [
        {20 * block + offset for block in blocks for offset in range(20)}
        for blocks in block_sets
    ]
    num_indexed = data.draw(st.integers(1, len(sets)))
    threshold = Fraction(data.draw(st.integers(1, 6)), 6)
    arrays = [np.array(sorted(tokens)) for tokens in sets]
    sizes = np.array([len(tokens) for tokens in sets])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_tree, "_MAX_TABLE_WORDS", 9)
        matches = list(
            prefix_tree.find_similar_sets(arrays, sizes, num_indexed, threshold)
        )
    candidate_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if a < num_indexed <= b or num_indexed == len(sets)
    ]
    assert sorted((a, b) for a, neighbours in matches for b in neighbours) == [
        (a, b)
        for a, b in candidate_pairs
        if meets_jaccard_threshold(sets[a], sets[b], threshold)
    ]
