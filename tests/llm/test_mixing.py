from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql.functions import col, lit

from shelfline.llm import jobs
from shelfline.llm.mixing import SourceMix, assign_cyclic_weights
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    write_parquet_table,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import frame, collect_sorted_rows

DOC_SIZES_SCHEMA = "doc_id bigint, source string, tokens bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def exact_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    targets = {}
    while weights:
        budget_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if budget_per_weight * weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                budget_per_weight * weights.pop(source), 3 * sizes[source]
            )
    return targets


def check_mix(spark, folder):
    docs_by_id = {row["doc_id"]: row for row in read_table_rows(folder, "documents")}
    rows_by_source = defaultdict(list)
    for row in jobs.source_mix(spark, folder).collect():
        doc = docs_by_id.pop(row.doc_id)
        assert row.size == len(words_of(doc["text"]))
        assert row.taken in [row.size * copies for copies in range(4)]
        rows_by_source[doc["source"]].append(row)
    assert not docs_by_id
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in exact_targets(sizes).items():
        rows = rows_by_source[source]
        assert {(row.source_size, row.target) for row in rows} == {
            (sizes[source], float(target))
        }
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_sources_meet_their_targets(spark, small):
    check_mix(spark, small)


def test_handles_cascading_caps_and_edge_case_rows(spark, tmp_path):
    sources = ["hot"] * 200 + ["mid"] * 25 + ["￿", "😀", "", "Z", None, None]
    rows = [
        (index, "a b c d e", None, source, 0) for index, source in enumerate(sources)
    ]
    rows += [
        (-1 - index, text, None, "odd", None)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(1000, None, None, "wordless", None)]
    check_mix(
        spark,
        write_parquet_table(frame(spark, DOCUMENT_SCHEMA, rows), tmp_path, "documents"),
    )


def test_empty_corpus(spark, tmp_path):
    check_mix(
        spark,
        write_parquet_table(frame(spark, DOCUMENT_SCHEMA, []), tmp_path, "documents"),
    )


def test_samples_are_nested_and_boundary_refinement_meets_budgets_exactly(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 4 = 0, 'a', 'b') AS source"
    )
    weights = frame(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", 1.0)])
    mix = SourceMix(docs, weights, size=lit(1), shares=(0.1, 0.7))
    small_sample, large_sample = (
        Counter(collect_sorted_rows(mix.documents(fraction))) for fraction in (0.1, 0.7)
    )
    assert small_sample <= large_sample
    assert Counter(source for _, source in small_sample.elements()) == {
        "a": 2000,
        "b": 2000,
    }
    assert Counter(source for _, source in large_sample.elements()) == {
        "a": 14_000,
        "b": 14_000,
    }
    repartitioned_mix = SourceMix(
        docs.repartition(3), weights, size=lit(1), shares=(0.1,)
    )
    assert Counter(collect_sorted_rows(repartitioned_mix.documents())) == small_sample


def test_preserves_columns_and_excludes_unweighted_sources(spark):
    rows = [(1, "a", 5), (1, "a", 5), (None, "a", 5), (2, "a", None), (3, "b", 15)]
    docs = with_conflicting_columns(frame(spark, DOC_SIZES_SCHEMA, rows))
    mixed = SourceMix(
        docs, frame(spark, WEIGHTS_SCHEMA, [("a", 1.0)]), size=col("tokens")
    ).documents()
    assert mixed.columns == docs.columns
    assert collect_sorted_rows(mixed, "doc_id", "copies") == [
        (doc_id, "copies") for doc_id in (1, 1, 1, 1, 2, 2, None, None)
    ]


def test_mixing_plan_has_no_python_udf_sort_or_hash_shuffle(spark, documents):
    mixed = SourceMix(documents, assign_cyclic_weights(documents, (1, 2))).documents()
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Sort", "hashpartitioning")
    )
