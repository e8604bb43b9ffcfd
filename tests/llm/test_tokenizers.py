import hashlib
import os
import random
import struct
import time
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import array, lit
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfline.llm import bpe, jobs, memo
from shelfline.llm.token_counts import (
    LongestMatchAutomaton,
    read_vocabulary,
    word_piece_count,
)
from tests.llm.support import EDGE_CASE_TEXTS, corpus, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def build_reference_bpe_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def build_reference_token_counter(pieces):
    vocabulary = {piece: index for index, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return lambda text: len(tokenizer.encode(text or "").ids)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANKS))


def test_bpe_round_trip_on_sample_corpus(spark, small, documents, ranks):
    encode = build_reference_bpe_encoder(ranks)
    expected = []
    for doc_id, text in collect_sorted_rows(documents, "doc_id", "text"):
        ids = encode(text)
        digests = map(
            hashlib.sha256, (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert_same_rows(jobs.bpe_round_trip(spark, small), expected)


def test_bpe_on_edge_case_and_duplicate_texts(spark, ranks):
    rng = random.Random(0)
    code_points = [
        *range(0x250),
        *range(0x2000, 0x2070),
        0x3000,
        0x4E2D,
        0xFEFF,
        0x1F600,
        *[32] * 200,
    ]
    texts = ["".join(map(chr, rng.choices(code_points, k=200))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "it's they'RE <|endoftext|>  \n\n x ",
        "=" * 5000,
    ]
    tokenizer = bpe.BytePairTokenizer(spark, ranks)
    encode = build_reference_bpe_encoder(ranks)
    docs_df = with_conflicting_columns(corpus(spark, texts)).withColumn(
        "ids", tokenizer.encode("text")
    )
    expected = [
        (n, encode(text or ""), (text or "").encode()) for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(docs_df.select("doc_id", "ids", tokenizer.decode("ids")))
        == expected
    )

    assert corpus(spark, []).select(tokenizer.encode("text")).collect() == []
    assert (
        docs_df.select(tokenizer.decode(lit(None).cast("array<int>"))).first()[0] == b""
    )
    with pytest.raises(PythonException):
        docs_df.select(tokenizer.decode(array(lit(len(ranks))))).collect()


@many_examples
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
    st.text("abc", max_size=30),
)
def test_backtracking_encoder_matches_reference_for_any_ranks(tokens, text):
    ranks = {
        token: rank
        for rank, token in enumerate(SINGLE_BYTES + [t.encode() for t in tokens])
    }
    ids = np.frombuffer(bpe.BacktrackingEncoder(ranks).encode(text), "<u4")
    assert ids.tolist() == build_reference_bpe_encoder(ranks)(text)


def test_token_pair_validation_only_looks_up_merge_neighbours():
    lookups = []

    class RecordingRanks(dict):
        def get(self, token, default):
            lookups.append(token)
            return super().get(token, default)

    tokens = [letter * 2**power for power in range(6) for letter in "ab"]
    assert bpe._is_valid_token_pair(
        RecordingRanks(zip(tokens, range(12))), ("a" * 32, "b" * 32)
    )
    assert len(lookups) < 3 * 64


def test_million_byte_word_is_tokenized_in_linear_time(ranks):
    encoder, counter = bpe.BacktrackingEncoder(ranks), LongestMatchAutomaton(
        ["a", "##a", "##aab"]
    )
    start_time = time.process_time()
    assert len(encoder.encode("ab" * 500_000)) == 4 * 500_000
    assert counter.count("a" * 10**6) == 10**6
    assert time.process_time() - start_time < 20


def test_word_piece_counts_on_sample_corpus(spark, small, documents):
    count_tokens = build_reference_token_counter(read_vocabulary())
    expected = [
        (doc_id, count_tokens(text))
        for doc_id, text in collect_sorted_rows(documents, "doc_id", "text")
    ]
    assert_same_rows(jobs.word_piece_counts(spark, small), expected)


def test_word_piece_counts_on_edge_case_and_duplicate_texts(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text(
        "a\n##a\n##aa\nli\n##ne\n.\n#\n", encoding="utf-8"
    )
    pieces, texts = read_vocabulary(tmp_path / "vocab.txt"), [
        *EDGE_CASE_TEXTS[:-1] * 2,
        "##a aaaa aab",
    ]
    count_col = word_piece_count(spark, "text", pieces)
    counts_df = with_conflicting_columns(corpus(spark, texts)).select(
        "doc_id", count_col
    )
    assert collect_sorted_rows(counts_df) == list(
        enumerate(map(build_reference_token_counter(pieces), texts))
    )
    assert corpus(spark, []).select(count_col).collect() == []


@many_examples
@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,4}", fullmatch=True)),
    st.text("ab c", max_size=25),
)
def test_automaton_matches_greedy_reference_for_any_vocabulary(pieces, text):
    assert LongestMatchAutomaton(pieces).count(text) == build_reference_token_counter(
        pieces
    )(text)


def test_memo_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(memo, "_MAX_ENTRIES", 10)
    length_cache = memo.Memo(len)
    assert [length_cache["x" * size] for size in range(100)] == list(range(100))
    assert 0 < len(length_cache) <= 10
