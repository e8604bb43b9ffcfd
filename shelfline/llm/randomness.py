"""Classify tokens as random strings or ordinary identifiers with two character-level Markov models."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    greatest,
    initcap,
    inline,
    instr,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
    zip_with,
)

from shelfline.operators.joins import filter_not_null

# Characters used in keys and identifiers, grouped by class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
TOKEN_CLASS = "[A-Za-z0-9+/_-]"

_ALPHABET = "".join(_CHARACTER_CLASSES)
# State 0 is the start of a token; the others are 1-based indices into the alphabet.
_NUM_STATES = len(_ALPHABET) + 1
_CLASS_OF_STATE = np.repeat(
    np.arange(len(_CHARACTER_CLASSES) + 1), [1, *map(len, _CHARACTER_CLASSES)]
)
# Minimum weight of the class-level estimate, so that unseen words do not look random.
_CLASS_WEIGHT = 0.5
_PRIOR_COUNT = 50


def _encode_states(token: Column) -> Column:
    """Map each character to its state; characters outside the alphabet reset to the start state."""
    characters = array_remove(split(token, ""), "")
    return transform(characters, lambda character: instr(lit(_ALPHABET), character))


def _encode_transitions(token: Column) -> Column:
    """Encode each transition as an index into the flattened ``from`` by ``to`` matrix."""
    prev_states = _encode_states(concat(lit(" "), token))
    transitions = zip_with(
        prev_states, _encode_states(token), lambda prev, curr: prev * _NUM_STATES + curr
    )
    return F.filter(transitions, lambda transition: transition % _NUM_STATES > 0)


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus ordinary identifiers."""

    log_ratios: np.ndarray

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio in nats (positive favours random), or null for null input."""
        log_ratios = lit(self.log_ratios)
        return aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda acc, index: acc + log_ratios[index],
        )


def _estimate_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate transition log probabilities, smoothed with class-level ones (e.g. digit to uppercase)."""
    membership = np.eye(len(_CHARACTER_CLASSES) + 1)[_CLASS_OF_STATE]
    class_counts = membership.T @ (counts + 1 / _NUM_STATES) @ membership
    class_probs = (
        class_counts / class_counts.sum(axis=1, keepdims=True) / membership.sum(axis=0)
    )
    prior_probs = membership @ class_probs @ membership.T
    smoothed_counts = counts + _PRIOR_COUNT * prior_probs
    char_probs = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    return np.log(_CLASS_WEIGHT * prior_probs + (1 - _CLASS_WEIGHT) * char_probs)


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train a model from ``token`` transition counts per ``is_random`` label, ignoring null rows.

    Only two 67 by 67 count matrices are collected to the driver. Unless both labels are present,
    the model scores every token as 0.
    """
    transitions_df = filter_not_null(samples, "token", "is_random").select(
        col("is_random").cast("int"),
        explode(_encode_transitions(col("token"))).alias("step"),
    )
    counts = np.zeros((2, _NUM_STATES * _NUM_STATES))
    for is_random, transition, count in (
        transitions_df.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, transition] = count
    if not counts.any(axis=1).all():
        counts[:] = 0
    ordinary, random = (
        _estimate_log_probabilities(row.reshape(_NUM_STATES, _NUM_STATES))
        for row in counts
    )
    return RandomnessModel((random - ordinary).ravel().round(3))


def generate_labelled_samples(docs: DataFrame, passage_chars: int = 100) -> DataFrame:
    """Generate one random and one ordinary sample per ``text``, for training on unlabelled corpora.

    The random sample is the text's digest in a common key encoding. The ordinary sample is an
    identifier in a common naming style. Its words come from ``passage_chars`` characters at a
    pseudo-random offset in the text, so that the corpus's own long words count as ordinary.
    """
    texts_df = filter_not_null(docs.select("text"), "text").withColumn(
        "seed", xxhash64("text")
    )
    passage_start = (
        pmod("seed", greatest(length("text") - passage_chars, lit(1))).cast("int") + 1
    )
    passage = lower(substring("text", passage_start, lit(passage_chars)))
    components_df = texts_df.select(
        F.slice(regexp_extract_all(passage, lit("[a-z]{3,}"), 0), 1, 4).alias("words"),
        sha2(col("seed").cast("string"), 256).alias("digest"),
        pmod(xxhash64("seed"), lit(10**16)).alias("number"),
    )

    digits = col("number").cast("string")
    camel_case = replace(initcap(array_join("words", " ")), lit(" "))
    ordinary_formats = [
        array_join("words", ""),
        array_join("words", "_"),
        array_join("words", "/"),
        upper(array_join("words", "_")),
        camel_case,
        concat(lit("get"), camel_case, substring(digits, 1, 1)),
        concat_ws("-", "words", substring(digits, 1, 4)),
        concat_ws("_", "words", concat(lit("v"), substring(digits, 1, 2))),
        regexp_replace(digits, r"(\d{4})\B", "$1-"),
        digits,
    ]
    base64 = F.base64(unhex("digest"))
    alphanumeric = translate(base64, "+/=", "")
    random_formats = [
        col("digest"),
        upper("digest"),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    ]

    def build_sample(formats: list[Column], is_random: bool) -> Column:
        token = elt((col("number") % len(formats) + 1).cast("int"), *formats)
        return struct(token.alias("token"), lit(is_random).alias("is_random"))

    return components_df.select(
        inline(
            array(
                build_sample(ordinary_formats, False),
                build_sample(random_formats, True),
            )
        )
    )
