import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException

from shelfline.llm import jobs
from shelfline.llm.warc import read_warc, write_warc
from shelfline.llm.warc_format import read_records, encode_record
from tests.llm.support import (
    write_parquet_table,
    run_spec_query,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, some with payloads that mimic WARC record framing.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "é" * 600
EDGE_CASE_PAGES = [
    (1, "http://a.example/", WARC_LIKE_PAYLOAD),
    (7, None, WARC_LIKE_PAYLOAD),
    (-3, "http://a.example/\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (4, "", None),
    (5, "http://a.example/5", ""),
    (8, "http://a.example/8", "x" * 999),
    (9, "http://a.example/9", "x" * 999),
    (10, "http://a.example/10", "é" * 500),
    (11, "http://a.example/11", "é" * 500),
    (12, "http://a.example/12", random.Random(0).randbytes(400_000).hex()),
]


def make_resource_member(record_id, block=b"body", **headers):
    return encode_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id, **headers}, block
    )


def read(data, max_bytes=10**6):
    records = read_records(io.BytesIO(data), max_bytes)
    return [record.get("record_id") or record["problem"] for record in records]


def test_round_trip_matches_sql(spark, small):
    expected = run_spec_query("warc_round_trip", "pages", f"{small}/pages.parquet")
    assert_same_rows(jobs.warc_round_trip(spark, small), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, EDGE_CASE_PAGES * 2, []])
def test_round_trip_on_edge_case_pages(spark, tmp_path, rows):
    folder = write_parquet_table(
        with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows)), tmp_path, "pages"
    )
    expected = run_spec_query(
        "warc_round_trip", "pages", f"{folder}/pages.parquet/*.parquet"
    )
    assert_same_rows(jobs.warc_round_trip(spark, folder), expected)


def test_offsets_point_to_individual_gzip_members(spark, tmp_path):
    folder = tmp_path / "with space%20"
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [*EDGE_CASE_PAGES, (None, "http://a.example/", WARC_LIKE_PAYLOAD)],
    ).coalesce(1)
    assert collect_sorted_rows(write_warc(pages_df, str(folder)), "records") == [(11,)]
    (archive,) = folder.iterdir()
    records = read_warc(spark, str(folder)).collect()
    for record in records:
        raw = gzip.decompress(archive.read_bytes()[record.offset :][: record.length])
        assert raw.startswith(b"WARC/1.1\r\n") and record.record_id.encode() in raw
    assert [record.payload for record in records].count(WARC_LIKE_PAYLOAD.encode()) == 2
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(folder))


# The records below are corrupted on purpose.
@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (
            gzip.compress(
                gzip.decompress(make_resource_member("2")).replace(b"body", b"bodx")
            ),
            "block-digest",
        ),
        (
            gzip.compress(
                gzip.decompress(make_resource_member("2")).replace(b"th: 4", b"th: 3")
            ),
            "content-length",
        ),
        (
            make_resource_member("2", **{"WARC-Payload-Digest": "sha1:" + "0" * 40}),
            "payload-digest",
        ),
        (
            make_resource_member("2", **{"WARC-Payload-Digest": "sha1:?"}),
            "unreadable digest",
        ),
        (make_resource_member("2")[:-8] + bytes(8), "broken gzip"),
        (make_resource_member("2", bytes(2 * 10**6)), "inflates to more"),
        (gzip.compress(b"plain text"), "WARC version"),
        (b"noise" * 20_000, "broken gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_is_reported_and_reading_resumes(damaged, problem):
    first_id, error, last_id = read(
        make_resource_member("1") + damaged + make_resource_member("3")
    )
    assert (first_id, last_id) == ("1", "3") and problem in error


def test_handles_truncated_files_and_sha256_digests():
    digest_header = {
        "WARC-Payload-Digest": "SHA-256:" + hashlib.sha256(b"body").hexdigest()
    }
    assert read(
        make_resource_member("1", **digest_header) + make_resource_member("2")[:30]
    ) == [
        "1",
        "the file ends inside a gzip member",
    ]
    assert read(b"") == []


def test_corrupt_record_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_resource_member("1") + make_resource_member("2")[:30]
    )
    assert (
        read_warc(spark, str(tmp_path), strict=False).filter("problem IS NULL").count()
        == 1
    )
    with pytest.raises(PythonException, match="ends inside"):
        read_warc(spark, str(tmp_path)).count()
