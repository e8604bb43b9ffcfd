"""Tests for secret scanning. All keys and passwords in this module are fake."""

import base64
import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import inline, lit

from shelfline.llm import jobs
from shelfline.llm.randomness import generate_labelled_samples, train_randomness_model
from shelfline.llm.secret_scan import SecretScanner
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    write_parquet_table,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

SAMPLE_HEX = "0123456789abcdef01234567"
SAMPLE_KEY = "q7Xv2LpZ9sKd4TbW1mRy8NcE"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
IDENTIFIERS = (
    """getUserAccountSettings AbstractSingletonProxyFactoryBean MAX_CONNECTION_POOL_SIZE
internationalization usr/local/share/applications parse_http_response_v2 2024-01-15-release-notes
Donaudampfschifffahrtsgesellschaft 4111111111111111 convertUtf8ToBase64String""".split()
)


@pytest.fixture(scope="module")
def scanner(documents):
    return SecretScanner(train_randomness_model(generate_labelled_samples(documents)))


def base_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def check_scan(spark, folder):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(folder, "documents")}
    for row in jobs.secret_scan(spark, folder).collect():
        spans = base_spans(texts.pop(row.doc_id))
        assert [
            span for span in row.spans.split(",") if span and "random" not in span
        ] == spans
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        for kind, *_ in PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
    assert not texts


def test_sample_corpus_matches_reference_regexes(spark, small):
    check_scan(spark, small)


def test_random_and_edge_case_texts_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        *"token PassWord api_key ſecret AKIA 😀 é abc = = : ' \" \n".split(" "),
        " ",
        SAMPLE_HEX[:12],
        "A1" * 8,
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefg",
        f"😀 secret: {SAMPLE_HEX} " * 3000,
    ]
    check_scan(
        spark,
        write_parquet_table(
            with_conflicting_columns(corpus(spark, texts)), tmp_path, "documents"
        ),
    )


def test_assignment_span_starts_at_keyword(spark, scanner):
    result_df = scanner.find(
        corpus(spark, [f'😀 Token = "{SAMPLE_HEX}" password: short'])
    )
    assert list(map(tuple, result_df.first().secrets)) == [
        ("assign", 2, 35),
        ("hex", 11, 35),
    ]


def test_empty_corpus(spark, tmp_path):
    check_scan(spark, write_parquet_table(corpus(spark, []), tmp_path, "documents"))


def test_markov_models_distinguish_keys_from_identifiers(spark, scanner):
    rng = random.Random(0)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    )
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(100)
    ]
    keys += [base64.b64encode(rng.randbytes(32)).decode() for _ in range(100)]
    keys += [rng.randbytes(20).hex().upper() for _ in range(100)]

    def count_detections(tokens):
        docs_df = corpus(spark, [f"é {token}, and on" for token in tokens])
        spans_df = scanner.find(docs_df).select("doc_id", inline("secrets"))
        assert all(
            span[1:] == ("random", 2, 2 + len(tokens[span[0]]))
            for span in collect_sorted_rows(spans_df)
        )
        return spans_df.count()

    assert count_detections(keys) >= 0.95 * len(keys)
    assert count_detections(IDENTIFIERS) == 0


def test_log_likelihood_ratio_reflects_training_labels(spark):
    schema = "token string, is_random boolean"
    samples_df = frame(
        spark,
        schema,
        [("ab" * 50, True), ("cd" * 50, False), (None, True), ("é", None)],
    )
    log_ratio = train_randomness_model(samples_df).log_likelihood_ratio
    scores = (
        spark.range(1)
        .select(log_ratio(lit("abab")), log_ratio(lit("cdcd")), log_ratio(lit("")))
        .first()
    )
    assert scores[0] > scores[2] == 0 > scores[1]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, scanner):
    cases = {
        f"😀 token = '{SAMPLE_HEX}' é {SAMPLE_KEY}": "😀 token = '[REDACTED]' é [REDACTED]",
        f"{SAMPLE_HEX} passwd:x.{SAMPLE_HEX}.y.{SAMPLE_HEX} end": "[REDACTED] passwd:[REDACTED] end",
        f"{SAMPLE_HEX}\n" * 2000: "[REDACTED]\n" * 2000,
        "token = short": "token = short",
        "": "",
        None: None,
    }
    redacted_df = scanner.redact(corpus(spark, list(cases)))
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(cases.values())
    )


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, tiny):
    plan = jobs.secret_scan(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all") == 4
