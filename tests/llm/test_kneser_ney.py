import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import kneser_ney
from shelfline.llm.hash_arrays import SortedHashArray
from shelfline.llm.texts import TokenizedTexts

ALPHABET_SIZE = kneser_ney.LAST_SYMBOL - kneser_ney.FIRST_SYMBOL + 1
MODEL_ID = np.int64(-1234567890123456789)


def build_reference_model(texts, order, modified):
    padded = [[1] * (order - 1) + text for text in texts]
    counts = {
        order: Counter(
            ngram for text in padded for ngram in zip(*(text[i:] for i in range(order)))
        )
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter()
        for ngram, count in counts[n + 1].items():
            counts[n][ngram[1:]] += count if ngram[1] == 1 else 1

    def discount(n, count):
        count_of_counts = Counter(counts[n].values())
        capped_count = min(count, 3) if modified else 1
        if not count_of_counts[capped_count] or not count_of_counts[1]:
            return capped_count / 2
        estimate = (
            capped_count
            - (capped_count + 1)
            * count_of_counts[1]
            / (count_of_counts[1] + 2 * count_of_counts[2])
            * count_of_counts[capped_count + 1]
            / count_of_counts[capped_count]
        )
        return estimate if 0 < estimate < capped_count else capped_count / 2

    def probability(ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        n = len(ngram)
        lower_order_prob = probability(ngram[1:])
        context_counts = [
            count for other, count in counts[n].items() if other[:-1] == ngram[:-1]
        ]
        discounted_count = counts[n][ngram] and counts[n][ngram] - discount(
            n, counts[n][ngram]
        )
        backoff_mass = sum(discount(n, count) for count in context_counts)
        return (
            (discounted_count + backoff_mass * lower_order_prob) / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    return probability


def pack_text_ngrams(texts, order):
    offsets = np.cumsum([0, *map(len, texts)])
    return kneser_ney.pack_ngrams(np.array(sum(texts, []), np.int64), offsets, order)


@pytest.mark.parametrize(("order", "modified"), [(1, True), (3, True), (4, False)])
def test_probabilities_match_reference_model_and_sum_to_one(spark, order, modified):
    rng = np.random.default_rng(0)
    texts = [
        (65_535 - rng.zipf(1.5, size).clip(max=60)).tolist()
        for size in (0, 1, 2, 300, 500)
    ]
    partial_counts = pa.Table.from_batches(
        kneser_ney.preaggregate_counts(
            (MODEL_ID, pack_text_ngrams([t], order)) for t in texts
        )
    )
    entries = kneser_ney.estimate_models(
        spark.createDataFrame(partial_counts), order, modified=modified
    )
    table = SortedHashArray.from_arrow(entries.toArrow())

    text = [*texts[3][:12], 7, *texts[4][50:60]]
    padded = [1] * (order - 1) + text
    reference_model = build_reference_model(texts, order, modified)
    log_probs = kneser_ney.log_probabilities(
        table, MODEL_ID, pack_text_ngrams([[9], [], text], order)[1:], order
    )
    expected = [
        math.log(reference_model(tuple(padded[i : i + order])))
        for i in range(len(text))
    ]
    assert log_probs == pytest.approx(expected, abs=1e-5)

    continuations = pack_text_ngrams([text], order)[5] >> 16 << 16 | np.arange(
        2, 2 + ALPHABET_SIZE, dtype=np.uint64
    )
    assert np.exp(
        kneser_ney.log_probabilities(table, MODEL_ID, continuations, order)
    ).sum() == pytest.approx(1)


def test_preaggregation_flushes_full_buffer_without_losing_counts(monkeypatch):
    monkeypatch.setattr(kneser_ney, "_TALLY_ENTRIES", 4)
    batches = [(i % 2, np.array([1, 2, 2, 3])) for i in range(6)]
    totals = (
        pa.Table.from_batches(kneser_ney.preaggregate_counts(batches))
        .to_pandas()
        .groupby(["model", "key"])
        .sum()
    )
    assert totals["count"].tolist() == [3, 6, 3] * 2


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_sorted_hash_array_returns_stored_value_or_default(size):
    table = SortedHashArray.of(np.arange(size) * -2, np.arange(size))
    assert table.get(np.arange(size) * -2, -1).tolist() == list(range(size))
    assert set(table.get(np.arange(100) * 2 + 1, -1)) == {-1}


def test_word_hashes_depend_on_every_byte_and_its_position():
    words = [
        "a" * size + suffix for size in range(20) for suffix in ("b", "b\x00", "ba")
    ]
    words += ["x" * 8 + "a" * 8 + "b" * 8, "x" * 8 + "b" * 8 + "a" * 8]
    hashes = TokenizedTexts(
        pa.array([" ".join(words), "\t".join(words)])
    ).hashes.reshape(2, -1)
    assert len(set(hashes[0])) == len(words) and (hashes[0] == hashes[1]).all()
