"""Toxicity classifier using multiple-instance learning: document labels, sentence-level scores.

Training makes two Spark passes over the labelled texts. The first selects features associated with
toxic documents. The second reduces each document to its feature occurrences, which are small
enough for ``noisy_or.fit``. Scoring is a single pass over whole texts with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, size, sqrt, xxhash64

from shelfline.llm import noisy_or
from shelfline.llm.hash_arrays import SortedHashArray
from shelfline.llm.kneser_ney import COUNTS_SCHEMA, preaggregate_counts
from shelfline.llm.sentences import Sentences
from shelfline.llm.tasks import (
    iter_chunks,
    checkpoint_to_storage,
    share,
    select_text_rows,
)
from shelfline.llm.texts import distinct, is_run_start, sum_segments
from shelfline.operators.joins import union_by_name, filter_not_null

_TOXIC_SPANS_TYPE = "array<struct<start:long,end:long,score:double>>"
# The low bits of a feature key are reserved for the text's index within its chunk.
_TEXT_INDEX_MASK = 2**20 - 1
_MIN_TOXIC_DOCUMENTS = 2
# Chi-square critical value at p = 0.001.
_MIN_CHI_SQUARE = 10.8


@dataclass(frozen=True)
class TrainingLimits:
    """Size limits for the classifier's training sample.

    Attributes:
        examples_per_class: Maximum labelled documents per class, sampled by id hash and weighted
            to preserve the original class distribution.
        features: Maximum candidate features, ranked by association with toxic documents.
        occurrences: Feature occurrences held in memory during fitting. Above this limit, examples
            are downsampled; texts are never truncated.
    """

    examples_per_class: int = 5_000
    features: int = 20_000
    occurrences: int = 2_000_000


def _extract_feature_keys(sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
    sentence_idx, hashes = sentences.features()
    return sentence_idx, hashes & ~_TEXT_INDEX_MASK


def _find_feature_occurrences(
    sentences: Sentences, feature_index: SortedHashArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (sentence, feature) pairs for known features, sorted by sentence."""
    sentence_idx, keys = _extract_feature_keys(sentences)
    feature_ids = feature_index.get(keys, -1)
    known = np.flatnonzero(feature_ids >= 0)
    return np.divmod(
        distinct(sentence_idx[known] << 32 | feature_ids[known].astype(np.int64)), 2**32
    )


def _build_feature_index(keys: np.ndarray) -> SortedHashArray:
    return SortedHashArray.of(keys, np.arange(len(keys)))


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model, aggregated per document with a leaky noisy-OR."""

    numbers: SortedHashArray
    weights: np.ndarray
    bias: float
    leak: float

    def _score_chunk(self, chunk: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
        sentences = Sentences(chunk["text"])
        sentence_idx, feature_ids = _find_feature_occurrences(sentences, self.numbers)
        logits = self.bias + np.bincount(
            sentence_idx, self.weights[feature_ids], len(sentences.text)
        )
        hazards = sum_segments(noisy_or.softplus(logits), sentences.bounds)
        sentence_scores = noisy_or.sigmoid(logits)
        toxic_idx = np.flatnonzero(sentence_scores >= threshold)
        span_fields = [
            sentences.starts[toxic_idx],
            sentences.ends[toxic_idx],
            sentence_scores[toxic_idx],
        ]
        toxic_spans = pa.ListArray.from_arrays(
            toxic_idx.searchsorted(sentences.bounds).astype(np.int32),
            pa.StructArray.from_arrays(span_fields, ["start", "end", "score"]),
        )
        doc_scores = -np.expm1(-hazards - noisy_or.softplus(self.leak))
        return pa.record_batch(
            {"doc_id": chunk["doc_id"], "score": doc_scores, "offending": toxic_spans}
        )

    def score(self, docs: DataFrame, *, sentence_threshold: float = 0.25) -> DataFrame:
        """Return the toxicity probability ``score`` and toxic spans per ``doc_id``, ``text`` row.

        ``offending`` lists the sentences scoring at or above the threshold. Each span runs from the
        first word to the last, as code point offsets with an exclusive end. Null or empty text has
        no sentences and gets the lowest possible score. Duplicate rows are each scored, ids may be
        null, other columns are ignored, and empty input returns an empty result.
        """
        shared_model = share(docs.sparkSession, self)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                yield shared_model.value._score_chunk(chunk, sentence_threshold)

        schema = f"{docs.select('doc_id').schema.toDDL()}, score double, offending {_TOXIC_SPANS_TYPE}"
        return select_text_rows(docs, "doc_id").mapInArrow(score_partition, schema)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Return a checkpointed stratified sample of texts with their labels and sample weights."""
    doc_labels = filter_not_null(labels, "doc_id", "toxic").groupBy("doc_id")
    doc_labels = checkpoint_to_storage(
        doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    sampled_labels = union_by_name(
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        .withColumn("weight", lit(max(class_counts.get(label, 0) / max_per_class, 1.0)))
        for label in (False, True)
    )
    # The sample size is bounded, so broadcast it to avoid shuffling the texts.
    return checkpoint_to_storage(
        select_text_rows(docs, "doc_id").join(broadcast(sampled_labels), "doc_id")
    )


def _select_toxic_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select features overrepresented in toxic documents, using a chi-square test."""

    def iter_keys_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for chunk in iter_chunks(batches):
            sentences = Sentences(chunk["text"])
            sentence_idx, keys = _extract_feature_keys(sentences)
            doc_features = distinct(keys | sentences.text[sentence_idx])
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[
                doc_features & _TEXT_INDEX_MASK
            ]
            yield 1, doc_features[is_toxic] & ~_TEXT_INDEX_MASK
            yield 0, doc_features[~is_toxic] & ~_TEXT_INDEX_MASK

    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return np.empty(0, np.int64)
    partial_counts = examples.mapInArrow(
        lambda batches: preaggregate_counts(iter_keys_by_label(batches)), COUNTS_SCHEMA
    )
    counts = partial_counts.groupBy("key").agg(
        F.sum(col("model") * col("count")).alias("toxic"), F.sum("count").alias("all")
    )
    toxic_rate = class_counts[True] / sum(class_counts.values())
    z_score = (col("toxic") - toxic_rate * col("all")) / sqrt(
        col("all") * toxic_rate * (1 - toxic_rate)
    )
    candidates = counts.filter(col("toxic") >= _MIN_TOXIC_DOCUMENTS)
    significant = candidates.filter(z_score > _MIN_CHI_SQUARE**0.5)
    return (
        significant.orderBy(z_score.desc(), "key")
        .limit(max_features)
        .toArrow()["key"]
        .to_numpy()
    )


def _build_bags(
    examples: DataFrame, feature_keys: np.ndarray, max_occurrences: int
) -> noisy_or.Bags:
    feature_index = share(examples.sparkSession, _build_feature_index(feature_keys))

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sentences = Sentences(chunk["text"])
            sentence_idx, feature_ids = _find_feature_occurrences(
                sentences, feature_index.value
            )
            offsets = sentence_idx.searchsorted(sentences.bounds).astype(np.int32)
            yield (
                chunk.drop_columns("text")
                .append_column("sentences", pa.array(np.diff(sentences.bounds)))
                .append_column(
                    "opens",
                    pa.ListArray.from_arrays(offsets, is_run_start(sentence_idx)),
                )
                .append_column(
                    "features", pa.ListArray.from_arrays(offsets, feature_ids)
                )
            )

    feature_schema = "sentences long, opens array<boolean>, features array<long>"
    bags = examples.mapInArrow(
        featurize_partition, f"{examples.drop('text').schema.toDDL()}, {feature_schema}"
    )
    bags = checkpoint_to_storage(bags)
    sample_fraction = max_occurrences / (
        bags.select(F.sum(size("features") + 1)).first()[0] or 1
    )
    uniform_hash = pmod(xxhash64("doc_id", lit("thinning")), lit(2**30)) / 2**30
    table = bags.filter(uniform_hash < sample_fraction).toArrow().sort_by("doc_id")

    is_instance_start = pc.list_flatten(table["opens"]).to_numpy().astype(bool)
    occurrence_counts = pc.list_value_length(table["opens"]).to_numpy()
    bag_idx = np.repeat(np.arange(len(table)), occurrence_counts)[is_instance_start]
    sample_weights = table["weight"].to_numpy()
    return noisy_or.Bags(
        positive=table["toxic"].to_numpy().astype(bool),
        weight=sample_weights / sample_weights.min(initial=np.inf),
        plain_instances=table["sentences"].to_numpy()
        - np.bincount(bag_idx, minlength=len(table)),
        bag=bag_idx,
        instance=np.cumsum(is_instance_start) - 1,
        feature=pc.list_flatten(table["features"]).to_numpy(),
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    limits: TrainingLimits = TrainingLimits(),
    penalty: float = 0.3,
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label (0 or 1).

    Null labels are ignored, and conflicting labels resolve to toxic. If either class has no
    examples, the model has no features and scores by length alone. A higher ``penalty`` means
    stronger regularization of the feature weights.
    """
    examples = _sample_training_examples(docs, labels, limits.examples_per_class)
    feature_keys = _select_toxic_features(examples, limits.features)
    bags = _build_bags(examples, feature_keys, limits.occurrences)
    weights, bias, leak = noisy_or.fit(bags, len(feature_keys), penalty)
    return ToxicityModel(
        _build_feature_index(feature_keys[weights > 0]),
        weights[weights > 0],
        bias,
        leak,
    )
