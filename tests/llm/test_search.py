import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from shelfline.llm import jobs, maxscore, search
from shelfline.llm.search import top_k
from tests.llm.support import (
    write_parquet_table,
    run_spec_query,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows

VECTOR_SCHEMA = "id bigint, terms array<bigint>, weights array<bigint>"


def brute_force_top_k(queries, rows, k):
    for query_id, terms, weights in queries:
        query_weights = dict(zip(terms, weights))
        scores = [
            (
                -sum(
                    query_weights.get(term, 0) * weight for term, weight in zip(*vector)
                ),
                row_id,
            )
            for row_id, *vector in rows
        ]
        for rank, (score, row_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, row_id, -score


def test_embedding_search_matches_sql(spark, data_root):
    folder = data_root / "sf0.1"
    expected = run_spec_query(
        "maxscore_search", "embeddings", folder / "embeddings.parquet"
    )
    assert_same_rows(jobs.maxscore_search(spark, str(folder)), expected)


@pytest.mark.parametrize("weights", [(1, 3), (-3, 3), (-(2**25), 2**25)])
def test_sparse_rows_with_ties_match_brute_force(spark, weights):
    rng = random.Random(1)

    def make_row(row_id):
        terms = rng.sample(range(40), rng.randrange(8))
        return row_id, terms, [rng.randint(*weights) for _ in terms]

    rows = [make_row(n) for n in range(-500, 2500)]
    queries = [make_row(n) for n in range(40)]
    rows += rows[:50]
    result_df = top_k(
        frame(spark, VECTOR_SCHEMA, queries * 2),
        frame(spark, VECTOR_SCHEMA, [*rows, (None, [1], [9]), (9999, None, None)]),
        7,
        shard_postings=5000,
        block_postings=70,
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 7))


def test_common_terms_are_probed_instead_of_traversed(monkeypatch):
    rare_flags = [row % 50 == 0 for row in range(2000)]
    terms = np.array(
        [term for has_rare in rare_flags for term in (0, 1)[: 1 + has_rare]]
    )
    offsets = np.cumsum([0, *(1 + has_rare for has_rare in rare_flags)])
    index = maxscore.ShardIndex(
        np.arange(2000), offsets, terms, 1 + terms * np.arange(len(terms))
    )
    traversed = []
    traverse = maxscore._Segment._traverse
    monkeypatch.setattr(
        maxscore._Segment,
        "_traverse",
        lambda self, terms, factors: traversed.append(terms)
        or traverse(self, terms, factors),
    )
    ids, _ = index.top(2, np.array([0, 1]), np.array([1, 1]), None)
    assert ids.tolist() == [1950, 1900]
    assert traversed == [[0, 1], [1]]


def test_invalid_vectors_are_excluded(spark, tmp_path):
    vectors = [
        (0, [-0.001, 0.5]),
        (1, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (3, [1.0]),
        (4, []),
        (20, None),
        (40, [1.0, None]),
        (60, [float("nan"), 1.0]),
        (80, [float("inf"), 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    )
    result_df = jobs.maxscore_search(
        spark, write_parquet_table(vectors_df, tmp_path, "embeddings")
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 1984),
        (0, 2, 2, 1984),
        (0, 3, 4, 0),
        (0, 4, 3, -64),
    ]


def test_rows_with_null_array_elements_are_excluded(spark):
    vectors_df = frame(
        spark,
        VECTOR_SCHEMA,
        [(1, [0], [2]), (2, [0, None], [9, 9]), (3, [0, 1], [9, None])],
    )
    assert collect_sorted_rows(top_k(vectors_df, vectors_df, 3)) == [(1, 1, 1, 4)]


def test_rejects_mismatched_term_and_weight_lengths(spark):
    vectors_df = frame(spark, VECTOR_SCHEMA, [(1, [0, 1], [2]), (2, [0], [3, 4])])
    with pytest.raises(PythonException, match="as many weights"):
        top_k(vectors_df, vectors_df, 3).collect()


@pytest.mark.parametrize(
    ("postings", "cores_per_shard", "blocks"),
    [(10, 8, 1), (10**6, 8, 8), (10**6, 0.01, 1), (10**9, 8, 1000)],
)
def test_block_count_scales_with_postings_and_available_cores(
    postings, cores_per_shard, blocks
):
    assert search._choose_block_count(postings, 10**6, cores_per_shard) == blocks


def test_empty_input_returns_no_rows_and_overflow_raises(spark):
    empty_df = frame(spark, VECTOR_SCHEMA, [])
    overflow_df = frame(spark, VECTOR_SCHEMA, [(1, [0], [2**40])])
    assert (
        top_k(empty_df, overflow_df, 3).count()
        == top_k(overflow_df, empty_df, 3).count()
        == 0
    )
    with pytest.raises(PythonException, match="beyond 64 bits"):
        top_k(overflow_df, overflow_df, 3).collect()
