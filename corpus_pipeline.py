"""From raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns. Any model or statistic that a stage fits comes from that
stage's own input. See each stage's underlying operator for how it handles edge cases.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from shelfline.llm.bpe import BytePairTokenizer
from shelfline.llm.jaccard import JaccardRule, drop_near_duplicates
from shelfline.llm.jobs import SOURCE_WEIGHTS
from shelfline.llm.mixing import SourceMix, assign_cyclic_weights
from shelfline.llm.quality import drop_low_quality
from shelfline.llm.randomness import generate_labelled_samples, train_randomness_model
from shelfline.llm.secret_scan import SecretScanner
from shelfline.llm.tasks import checkpoint_to_storage
from shelfline.session import start_session
from shelfline.sources.files import escape_glob
from shelfline.sources.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or outside their language's perplexity range."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group (word 5-gram Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, JaccardRule(shingle_words=5, threshold=0.8))


def redact_secrets(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped."""
    scanner = SecretScanner(train_randomness_model(generate_labelled_samples(docs)))
    return scanner.redact(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Resample documents, in up to three passes, so each source's word share matches its weight."""
    return SourceMix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_passes=3
    ).documents()


def encode(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Encode each document as byte-level BPE ``token_ids``. Null or empty text yields no tokens."""
    token_ids = BytePairTokenizer.from_file(spark).encode("text").alias("token_ids")
    encoded = docs.select("doc_id", "lang", "source", token_ids)
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, checkpointing each stage's output to Parquet."""
    docs = spark.read.parquet(escape_glob(f"{corpus_dir}/documents.parquet"))
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, corpus_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = start_session()
    with scratch_scope(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
