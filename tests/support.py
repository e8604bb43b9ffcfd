"""Helpers for building small test tables and comparing results."""

import math
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfline import Marts
from shelfline.marts.graph import open_marts
from shelfline.sources.raw import FolderTables
from shelfline.sources.schemas import ALL_SCHEMAS, expected_types
from shelfline.specs import spec_sql

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}
ROW_DEFAULTS = {"is_active": True, "received_at": datetime(2025, 2, 1)}
CUTOFF = datetime(2025, 4, 1)

AGENT = {"user_id": 1, "role": 2}

at = datetime.fromisoformat


def make_raw_table(table, rows):
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in expected_types(table).items()
    )
    return pa.Table.from_pylist([ROW_DEFAULTS | row for row in rows], schema)


def write_raw_tables(folder, tables):
    for table in ALL_SCHEMAS:
        pq.write_table(
            make_raw_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def read_raw_tables(folder):
    return {
        table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        for table in ALL_SCHEMAS
    }


class LandingZone:
    """A directory of raw tables that receives new files between job runs."""

    def __init__(self, spark, folder, tables):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0
        self.deliver(**{table: tables.get(table, []) for table in ALL_SCHEMAS})
        settings = open_marts(spark, str(folder)).in_sandbox().settings
        self.settings = replace(settings, ids_per_block=16)

    @property
    def marts(self):
        """Return a fresh ``Marts`` instance to simulate a new job run."""
        return Marts(FolderTables(self.spark, str(self.folder)), self.settings)

    def deliver(self, **tables):
        self.deliveries += 1
        for table, rows in tables.items():
            directory = self.folder / f"{table}.parquet"
            directory.mkdir(exist_ok=True)
            pq.write_table(
                make_raw_table(table, rows), directory / f"{self.deliveries}.parquet"
            )


def frame(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema such as ``"id bigint, name string"``."""
    columns = dict(column.split() for column in schema.split(","))
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in columns.items()
    )
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def box(x, y, width=10, height=20):
    return (
        f'{{"x_min": {x}, "x_max": {x + width}, "y_min": {y}, "y_max": {y + height},'
        f' "width": {width}, "height": {height}}}'
    )


def make_detection(inference_id, recognition_id, bounding_box, object_id=1, score=0.9):
    return {
        "inference_id": inference_id,
        "recognition_id": recognition_id,
        "library_object_id": object_id,
        "score": score,
        "bounding_box": bounding_box,
    }


def collect_sorted_rows(df, *columns):
    """Collect the DataFrame's rows as tuples, sorted with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    rows = [tuple(row) for row in rows]
    float_indexes = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row):
        indexes = sorted(range(len(row)), key=float_indexes.__contains__)
        return [(row[index] is None, row[index]) for index in indexes]

    return sorted(rows, key=sort_key)


def assert_same_rows(df, expected):
    def values_match(a, b):
        is_close = (
            isinstance(a, float) and b is not None and math.isclose(a, b, abs_tol=1e-6)
        )
        return a == b or is_close

    actual, expected = collect_sorted_rows(df), sort_rows(expected)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not all(
            values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(folder, received_before=None):
    """Open a DuckDB connection with the raw tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for table in ALL_SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        apply_cutoff = received_before and "received_at" in expected_types(table)
        condition = f"received_at < '{received_before}'" if apply_cutoff else "true"
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{files}' WHERE {condition}"
        )
    return connection


def spec_rows(name, folder, select="*", where="true", received_before=None):
    query = f"SELECT {select} FROM ({spec_sql(name)}) WHERE {where}"
    return connect_duckdb(folder, received_before).execute(query).fetchall()


def area_under_roc(labels, scores):
    positive = labels.to_numpy(bool)
    ranks = scores.rank().to_numpy()
    return (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()


def reference_connected_components(edges):
    """Map each node to its connected component using depth-first search, ignoring self-loops."""
    neighbours = {}
    for a, b in edges:
        if a != b:
            neighbours.setdefault(a, set()).add(b)
            neighbours.setdefault(b, set()).add(a)
    component_by_node = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = start
                stack.extend(neighbours[node])
    return component_by_node
