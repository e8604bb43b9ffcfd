import math
from collections import Counter, defaultdict

import pytest

from shelfline.llm.quality import evaluate_quality
from tests.llm.support import corpus, generate_text
from tests.support import collect_sorted_rows


def trigrams(text):
    words = [None, None, *text.split()]
    return list(zip(words, words[1:], words[2:]))


def count_ngrams(texts):
    counts = {3: Counter(ngram for text in texts for ngram in trigrams(text))}
    for order in (2, 1):
        counts[order] = Counter()
        for ngram, count in counts[order + 1].items():
            counts[order][ngram[1:]] += count if ngram[1] is None else 1
    return counts


def compute_discounts(counts):
    count_of_counts = Counter(counts.values())
    discounts = [0]
    base_discount = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    for k in (1, 2, 3):
        discount = (
            count_of_counts[k]
            and k
            - (k + 1) * base_discount * count_of_counts[k + 1] / count_of_counts[k]
        )
        discounts.append(discount if 0 < discount < k else k / 2)
    return discounts


def reference_perplexity(text, counts, discounts):
    counts_by_context = defaultdict(list)
    for order_counts in counts.values():
        for ngram, count in order_counts.items():
            counts_by_context[ngram[:-1]].append(count)
    shape_counts = Counter(word.endswith(".") for (word,) in counts[1])

    def compute_probability(trigram):
        prob = (
            (shape_counts[trigram[-1].endswith(".")] + 1 / 32)
            / (shape_counts.total() + 1)
            / 1e9
        )
        for order in (1, 2, 3):
            ngram, order_discounts = trigram[-order:], discounts[order]
            if context_counts := counts_by_context[ngram[:-1]]:
                ngram_count = counts[order][ngram]
                backoff_mass = sum(
                    order_discounts[min(count, 3)] for count in context_counts
                )
                prob = (
                    ngram_count
                    - order_discounts[min(ngram_count, 3)]
                    + backoff_mass * prob
                ) / sum(context_counts)
        return prob

    log_probs = [math.log(compute_probability(trigram)) for trigram in trigrams(text)]
    return math.exp(-sum(log_probs) / len(log_probs))


def test_perplexity_matches_leave_one_out_reference(spark):
    training_texts = [
        *(generate_text(seed, 150) for seed in range(25)),
        generate_text(0, 60, "zo pi wu be fa"),
    ]
    fragments = [generate_text(0, 30), generate_text(99, 20), "unheard of."]
    discounts = {
        order: compute_discounts(counts)
        for order, counts in count_ngrams(training_texts).items()
    }
    expected = [
        reference_perplexity(
            text, count_ngrams(set(training_texts) - {text}), discounts
        )
        for text in training_texts + fragments
    ]
    actual = collect_sorted_rows(
        evaluate_quality(corpus(spark, training_texts + fragments)),
        "doc_id",
        "perplexity",
    )
    assert [perplexity for _, perplexity in actual] == pytest.approx(expected, rel=1e-4)
