"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from shelfline.specs import spec_sql
from tests.support import frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00 \x00\x00 a\x00",
    "Über 😀 naïve word and 漢字。 İstanbul ǅ",
    "12 34 ... !!!",
    "line\n\nline\nline\r\n \n \nline",
    "a" * 50_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_key text_key model key count size draw copies weight share node score toxic block "
    "hex secrets first stays threshold payload fingerprint original id terms seed"
).split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, syllables="ta ne ri ko mu sa le vi do ga"):
    """Generate sentences in a synthetic language whose word frequencies follow Zipf's law."""
    parts = syllables.split()
    vocabulary = parts + [
        a + b + c for a in parts for b in parts for c in ["", *parts[:3]]
    ]
    rng = random.Random(seed)
    words = rng.choices(
        vocabulary, [1 / (rank + 1) for rank in range(len(vocabulary))], k=num_words
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def corpus(spark, texts, lang="xx", source="web"):
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return frame(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def read_table_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_parquet_table(df, folder, table_name):
    df.write.parquet(f"{folder}/{table_name}.parquet")
    return str(folder)


def run_spec_query(spec_name, table_name, path):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{path}'")
    return connection.execute(spec_sql(spec_name)).fetchall()
