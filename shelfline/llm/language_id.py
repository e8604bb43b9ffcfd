"""Language identification using one interpolated Kneser-Ney character model per language."""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    exp,
    expr,
    get,
    lit,
    log,
    percentile,
    pmod,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelfline.llm import kneser_ney
from shelfline.llm.hash_arrays import SortedHashArray, score_texts
from shelfline.llm.kneser_ney import log_probabilities, pack_ngrams, preaggregate_counts
from shelfline.llm.tasks import iter_chunks, checkpoint_to_storage, select_text_rows
from shelfline.llm.texts import CodePoints, distinct, sum_segments
from shelfline.operators.joins import filter_not_null

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_WORD_SEPARATOR = ord(" ")
_SURROGATES, _SURROGATE_COUNT = 0xD800, 0x800
_CALIBRATION_FOLDS = 10
_INVERSE_TEMPERATURE_GRID = [2 ** (step / 2) for step in range(-12, 5)]
# Below roughly this many characters, sampling noise affects cross-entropy more than topic does.
_STEADY_LENGTH = 200
# Lower bound on the rejection threshold, in nats per character above the language's median.
_MIN_EXCESS = 0.5


def _encode_character(character: str) -> int:
    """Map letters and marks to their code points, and everything else to the word separator.

    Rare code points beyond 16 bits are mapped into the surrogate range, which valid text never uses.
    """
    code_point = ord(character)
    if unicodedata.category(character)[0] not in "LM":
        return _WORD_SEPARATOR
    return (
        code_point
        if code_point <= 0xFFFF
        else _SURROGATES + code_point % _SURROGATE_COUNT
    )


def _grams(characters: CodePoints, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each letter and end-of-word separator, and the text offsets."""
    symbols = characters.classify(_encode_character, np.uint16)
    is_letter = symbols != _WORD_SEPARATOR
    keep_mask = is_letter | np.roll(is_letter, 1)
    offsets = np.concatenate(
        [[0], np.cumsum(sum_segments(keep_mask, characters.bounds))]
    )
    return pack_ngrams(symbols[keep_mask], offsets, order), offsets


def _compute_confidences(inverse_temperature: float) -> Column:
    """Compute unnormalized softmax weights per language, scaling by sqrt(length), not length."""
    scale = inverse_temperature * sqrt("length")
    return transform(
        "entropies", lambda entropy: exp(scale * (col("lowest") - entropy))
    )


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


@dataclass(frozen=True)
class LanguageModels:
    """Trained models and calibration parameters returned by ``train_language_models``.

    Attributes:
        languages: Mapping from language to model hash, sorted by language.
        entries: Checkpointed table containing all the models.
        order: Characters per n-gram.
        sharpness: Inverse softmax temperature for converting cross-entropies to probabilities.
        usual_entropy: Median cross-entropy of held-out texts for each language.
        max_excess: Maximum cross-entropy above that median before a long text is rejected.
    """

    languages: dict[str, int]
    entries: DataFrame
    order: int
    sharpness: float = 1.0
    usual_entropy: tuple[float, ...] = ()
    max_excess: float = math.inf

    def cross_entropies(self, docs: DataFrame, *columns: str) -> DataFrame:
        """Return ``columns`` with each language's cross-entropy in nats per character.

        ``lowest`` is the minimum cross-entropy, and ``best`` is the index of that language.
        """
        model_hashes = np.array(list(self.languages.values()), np.int64)
        order = self.order

        def score_chunk(
            chunk: pa.RecordBatch, table: SortedHashArray
        ) -> pa.RecordBatch:
            characters = CodePoints(chunk["text"])
            letter_counts = sum_segments(
                characters.classify(str.isalpha, bool), characters.bounds
            )
            ngrams, offsets = _grams(characters, order)
            unique_ngrams = distinct(ngrams)
            lengths = np.diff(offsets)
            ngram_indices = (
                SortedHashArray.of(unique_ngrams, np.arange(len(unique_ngrams)))
                .get(ngrams, 0)
                .astype(np.intp)
            )
            entropies = np.empty((len(chunk), len(model_hashes)))
            for index, model_hash in enumerate(model_hashes):
                log_probs = log_probabilities(table, model_hash, unique_ngrams, order)
                entropies[:, index] = -sum_segments(
                    log_probs[ngram_indices], offsets
                ) / np.maximum(lengths, 1)
            scored = chunk.drop_columns("text")
            scored = scored.append_column(
                "length", pa.array(lengths * (letter_counts > 0))
            )
            entropy_lists = pa.array(list(entropies), pa.list_(pa.float64()))
            return scored.append_column("entropies", entropy_lists)

        texts = select_text_rows(docs, *columns)
        schema = (
            f"{texts.drop('text').schema.toDDL()}, length long, entropies array<double>"
        )
        scored = score_texts(texts, self.entries, score_chunk, schema)
        scored = scored.withColumn(
            "lowest", when(col("length") > 0, array_min("entropies"))
        )
        return scored.withColumn(
            "best", expr("int(array_position(entropies, lowest)) - 1")
        )

    def excess(self) -> Column:
        """Return cross-entropy above the best language's median, scaled down for short texts."""
        median_entropy = get(
            lit(list(self.usual_entropy)).cast("array<double>"), "best"
        )
        return (col("lowest") - median_entropy) * sqrt(
            expr(f"length / (length + {_STEADY_LENGTH})")
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each ``doc_id, text`` row.

        ``lang_pred`` is the language with the lowest ``cross_entropy``, with ties broken by name.
        ``score`` is its calibrated probability among the trained languages. ``rejected`` flags
        texts that exceed the rejection threshold even for this language.

        Texts that are null or have no letters are labelled ``und``, scored 0 and rejected, as are
        all texts if no language was trained. Duplicate rows each get a result, ids may be null,
        other columns are ignored, and empty input produces an empty result.
        """
        language = get(lit(list(self.languages)).cast("array<string>"), "best")
        score = try_divide(lit(1.0), _total(_compute_confidences(self.sharpness)))
        return self.cross_entropies(docs, "doc_id").select(
            "doc_id",
            coalesce(language, lit(UNDETERMINED)).alias("lang_pred"),
            coalesce(score, lit(0.0)).alias("score"),
            col("lowest").alias("cross_entropy"),
            coalesce(self.excess() > self.max_excess, language.isNull()).alias(
                "rejected"
            ),
        )


def _calibrate(
    models: LanguageModels, held_out_docs: DataFrame, reject_share: float
) -> LanguageModels:
    """Fit the softmax temperature and rejection threshold on held-out labelled texts."""
    language_names = lit(list(models.languages)).cast("array<string>")
    scored = checkpoint_to_storage(
        filter_not_null(models.cross_entropies(held_out_docs, "doc_id", "lang"), "best")
    )
    scored = scored.withColumn(
        "true", array_position(language_names, col("lang")).cast("int") - 1
    )

    def log_loss(inverse_temperature: float) -> Column:
        confidences = _compute_confidences(inverse_temperature)
        # The probability floor keeps a few mislabelled texts from flattening the distribution.
        return -F.sum(log(get(confidences, "true") / _total(confidences) + 1e-3))

    def compute_quantile(
        df: DataFrame, keys: list[str], value: Column, quantile: float
    ) -> list:
        histogram = df.groupBy(*keys, F.round(value, 2).alias("value")).count()
        return (
            histogram.groupBy(*keys)
            .agg(percentile("value", quantile, col("count")))
            .collect()
        )

    correct_predictions = scored.filter(col("best") == col("true"))
    medians = dict(compute_quantile(correct_predictions, ["best"], col("lowest"), 0.5))
    if not medians:
        return models
    median_entropies = tuple(
        medians.get(index) for index in range(len(models.languages))
    )
    models = replace(models, usual_entropy=median_entropies)
    ((threshold,),) = compute_quantile(
        correct_predictions, [], models.excess(), 1 - reject_share
    )
    _, inverse_temperature = min(
        zip(
            scored.select(*map(log_loss, _INVERSE_TEMPERATURE_GRID)).first(),
            _INVERSE_TEMPERATURE_GRID,
        )
    )
    return replace(
        models, sharpness=inverse_temperature, max_excess=max(threshold, _MIN_EXCESS)
    )


def train_language_models(
    docs: DataFrame, *, order: int = 4, reject_share: float = 0.001
) -> LanguageModels:
    """Train one model per language on the full ``text`` of every row with a ``lang``.

    A tenth of the texts are held out, split by text hash to keep duplicates together, and scored
    by models trained on the rest. Those scores calibrate the probabilities and a threshold that
    rejects at most about ``reject_share`` of in-distribution texts. The final models use all the
    data. A language too rare to appear in the calibration split never rejects a text.
    """
    kneser_ney.check_order(order)
    labelled = filter_not_null(docs.select("doc_id", "text", "lang"), "text", "lang")
    labelled = labelled.filter(col("text").rlike(r"\p{L}"))
    # Reserve the lowest bit of the model hash to flag counts from the calibration split.
    model_hash = xxhash64("lang").bitwiseAND(-2)
    is_calibration = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    languages = dict(
        sorted(labelled.select("lang", model_hash).distinct().take(MAX_LANGUAGES + 1))
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it the right column?"
        )

    def iter_model_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for chunk in iter_chunks(batches):
            model_hashes = chunk["model"].to_numpy()
            for current_hash in np.unique(model_hashes):
                yield current_hash, _grams(
                    CodePoints(chunk["text"].filter(model_hashes == current_hash)),
                    order,
                )[0]

    def fit_models(counts: DataFrame) -> DataFrame:
        return checkpoint_to_storage(
            kneser_ney.estimate_models(counts, order, modified=False)
        )

    texts = select_text_rows(
        labelled, (model_hash + is_calibration.cast("long")).alias("model")
    )
    partial_counts = texts.mapInArrow(
        lambda batches: preaggregate_counts(iter_model_ngrams(batches)),
        kneser_ney.COUNTS_SCHEMA,
    )
    counts = kneser_ney.add_up(partial_counts)
    uncalibrated = LanguageModels(
        languages, fit_models(counts.filter("model & 1 = 0")), order
    )
    calibrated = _calibrate(uncalibrated, labelled.filter(is_calibration), reject_share)
    all_counts = kneser_ney.add_up(counts.withColumn("model", expr("model & -2")))
    return replace(calibrated, entries=fit_models(all_counts))
