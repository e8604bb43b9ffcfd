"""Read and write web archives (WARC), one file per task and one record at a time.

Tasks stream the files through PyArrow, which supports HDFS, S3, GCS and shared mounts.
"""

import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfline.llm.tasks import limit_arrow_batches, checkpoint_to_storage
from shelfline.llm.warc_format import (
    CorruptRecordError,
    format_digest,
    read_records,
    encode_record,
)
from shelfline.operators.joins import lookup, filter_not_null
from shelfline.sources.files import make_folder, list_names, qualify_path

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)

# The WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_ID_TEMPLATE = "<urn:page:{}>"
_BATCH_BYTES = 4 * 2**20
_RECORD_OVERHEAD_BYTES = 1000


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by ``write_warc``; return null for other ids."""
    return regexp_extract(
        record_id, _RECORD_ID_TEMPLATE.format(r"(-?\d+)"), 1
    ).try_cast("long")


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI, which is unescaped and may use s3a or s3n, for PyArrow."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def _encode_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _RECORD_ID_TEMPLATE.format(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": format_digest(hashlib.sha1(payload).digest()),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _RECORD_ID_TEMPLATE.format(page["original"]) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page id to each duplicate, matching on fingerprints, not payloads."""
    meets_min_size = octet_length("payload") >= min_revisit_bytes
    hashed_pages = pages.withColumn(
        "fingerprint", when(meets_min_size, unhex(sha2("payload", 256)))
    )
    fingerprints = checkpoint_to_storage(
        filter_not_null(hashed_pages.where(meets_min_size), "page_id").select(
            "page_id", "fingerprint"
        )
    )
    id_bounds = F.min("page_id").alias("lowest"), F.max("page_id").alias("original")
    originals = (
        fingerprints.groupBy("fingerprint")
        .agg(*id_bounds)
        .where("lowest < original")
        .drop("lowest")
    )
    revisits = lookup(fingerprints, originals, "fingerprint", "inner").where(
        "page_id < original"
    )
    return lookup(
        hashed_pages,
        checkpoint_to_storage(revisits.distinct()),
        ["page_id", "fingerprint"],
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write a record per ``page_id``, ``url``, ``html`` row; return record counts per ``file``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the highest page id is
    stored as a response and the others as revisits of it. The output directory must be new or
    empty. Files get their final name only once complete, and a retried task overwrites its own.

    Null HTML becomes an empty payload, and a null URL is omitted. Duplicate rows are each written,
    and a page with a null id is always a response. Other columns are ignored; empty input writes
    no files.
    """
    spark = pages.sparkSession
    if list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    make_folder(spark, output_dir)
    output_dir = qualify_path(spark, output_dir)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        task, (file_system, path) = TaskContext.get(), _resolve_file_system(output_dir)
        file_name = f"part-{task.partitionId():05d}.warc.gz"
        temp_path = f"{path}/.{file_name}.{task.taskAttemptId()}"
        record_count = 0
        with file_system.open_output_stream(
            temp_path, None, buffer_size=_BATCH_BYTES
        ) as stream:
            for batch in chain([first_batch], batches):
                stream.write(
                    b"".join(
                        _encode_page_record(page, date) for page in batch.to_pylist()
                    )
                )
                record_count += len(batch)
        file_system.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            {"file": [f"{output_dir}/{file_name}"], "records": [record_count]}
        )

    limit_arrow_batches(spark)
    payloads = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    to_write = _with_revisit_targets(payloads, min_revisit_bytes).drop("fingerprint")
    return checkpoint_to_storage(
        to_write.mapInArrow(write_partition, "file string, records long")
    )


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_record_bytes: int = 2**30,
) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files at a path or glob, using ``RECORD_SCHEMA``.

    Lengths, block digests and payload digests are verified. ``payload`` is the HTTP body as stored,
    or the whole block for non-HTTP records, and ``payload_digest`` is its hex SHA-1. A revisit has
    the declared digest and no payload. A corrupt record fails a ``strict`` read; otherwise it
    yields a row with only its location and ``problem``. Empty files and directories yield no rows.
    """

    def read_file(uri: str) -> Iterator[dict]:
        file_system, file_path = _resolve_file_system(uri)
        with file_system.open_input_file(file_path) as stream:
            for record in read_records(stream, max_record_bytes):
                if strict and "problem" in record:
                    raise CorruptRecordError(
                        f"{uri} at {record['offset']}: {record['problem']}"
                    )
                yield record | {"file": uri}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["path"].to_pylist())
        buffer, buffered_bytes = [], 0
        for record in chain.from_iterable(map(read_file, uris)):
            buffer.append(record)
            buffered_bytes += len(record.get("payload") or b"") + _RECORD_OVERHEAD_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    # Spark only lists the files and partitions them by size; it does not read their content.
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    return files.select("path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill ``columns`` of each revisit from the record it refers to, if their digests match.

    ``records`` is scanned twice, so it should be materialized first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    join_keys = [col("record_id").alias("refers_to"), "payload_digest"]
    originals = (
        records.where(~is_revisit)
        .groupBy(*join_keys)
        .agg(*(F.max(c).alias(c) for c in columns))
    )
    revisits = records.where(is_revisit).drop(*columns)
    resolved = lookup(revisits, originals, ["refers_to", "payload_digest"])
    return records.where(~is_revisit).unionByName(resolved)
