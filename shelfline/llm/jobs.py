"""Jobs that run each operator on a folder of corpus tables named ``<table>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    explode_outer,
    expr,
    octet_length,
    sha2,
    size,
    transform,
)

from shelfline.llm.bpe import BytePairTokenizer
from shelfline.llm.jaccard import JaccardRule, jaccard_groups
from shelfline.llm.language_id import train_language_models
from shelfline.llm.mixing import SourceMix, assign_cyclic_weights
from shelfline.llm.quality import evaluate_quality
from shelfline.llm.randomness import generate_labelled_samples, train_randomness_model
from shelfline.llm.search import quantise_vectors, top_k
from shelfline.llm.secret_scan import SecretScanner
from shelfline.llm.tasks import checkpoint_to_storage
from shelfline.llm.token_counts import read_vocabulary, word_piece_count
from shelfline.llm.toxicity import train_toxicity_model
from shelfline.llm.warc import extract_page_id, read_warc, resolve_revisits, write_warc
from shelfline.sources.files import escape_glob
from shelfline.sources.scratch import scratch_folder

SOURCE_WEIGHTS = (1, 2, 3)


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def _in_fold(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, deduplicating large payloads, and read back the record metadata.

    For a revisit record, ``refers_to`` is the page whose response stores the payload, and the size
    and SHA-1 describe that payload.
    """
    archive_path = scratch_folder(spark)
    write_warc(
        _read_table(spark, folder, "pages"), archive_path, min_revisit_bytes=1000
    )
    records = read_warc(spark, escape_glob(archive_path)).select(
        "record_id",
        "record_type",
        "refers_to",
        "payload_digest",
        octet_length("payload").cast("long").alias("payload_bytes"),
    )
    return resolve_revisits(checkpoint_to_storage(records), "payload_bytes").select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix.

    Source weights cycle through 1, 2 and 3, and each document is sampled at most three times.
    """
    docs = _read_table(spark, folder, "documents")
    return SourceMix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_passes=3
    ).takes()


def maxscore_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest other vectors for every 20th vector, by exact quantised inner product."""
    vectors = quantise_vectors(
        _read_table(spark, folder, "embeddings"), "vec_id", "embedding", scale=64
    )
    neighbours = top_k(
        vectors.filter(col("id") % 20 == 0), vectors, 20, exclude_self=True
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and offending sentences.

    Labels for a fifth of the documents are ``held_out`` from training for evaluation.
    """
    docs = _read_table(spark, folder, "documents")
    held_out = _in_fold(5, 0)
    model = train_toxicity_model(
        docs, _read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = model.score(docs)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "offending"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets, returning ``kind:start:end`` spans and a count per kind.

    ``base_sha256`` hashes the span list excluding spans detected only by the Markov models,
    so it is stable across retraining.
    """
    docs = _read_table(spark, folder, "documents")
    scanner = SecretScanner(train_randomness_model(generate_labelled_samples(docs)))

    def count_spans(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != "random")
    return scanner.find(docs).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_spans("random"),
    )


def perplexity_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition counts, n-gram perplexity and quality filter result."""
    return evaluate_quality(_read_table(spark, folder, "documents"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and probability, flagging those that fit no known language.

    A quarter of the documents are ``held_out`` from training for evaluation.
    """
    docs = _read_table(spark, folder, "documents")
    held_out = _in_fold(4, 2)
    predictions = train_language_models(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of both results."""
    tokenizer = BytePairTokenizer.from_file(spark)
    # Wrap the ids in a generator so Spark reuses them instead of re-encoding for the decode step.
    token_ids = explode_outer(array(tokenizer.encode("text", packed=True))).alias("ids")
    encoded = _read_table(spark, folder, "documents").select("doc_id", token_ids)
    return encoded.select(
        "doc_id",
        expr("octet_length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(tokenizer.decode("ids", packed=True), 256).alias("decoded_sha256"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents transitively by Jaccard similarity >= 0.9 on three-word shingles."""
    rule = JaccardRule(shingle_words=3, threshold=0.9)
    return jaccard_groups(_read_table(spark, folder, "documents"), rule)


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's greedy word-piece tokens using a 32,000-piece vocabulary."""
    n_tokens = word_piece_count(spark, "text", read_vocabulary()).alias("n_tokens")
    return _read_table(spark, folder, "documents").select("doc_id", n_tokens)
