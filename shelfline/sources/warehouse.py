"""Read and write output tables in the target catalog namespace."""

import json
import logging
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfline.settings import Settings
from shelfline.sources import files
from shelfline.sources.partitions import (
    recover_partition_swaps,
    overwrite_partitions,
    partition_folder,
)
from shelfline.sources.raw import SchemaError

log = logging.getLogger(__name__)

PLAIN_FILE_FORMATS = ("parquet", "orc")
# Identifies each row's target table in a multi-table write.
TABLE_NAME_COLUMN = "of_table"


def quote_sql_string(text: str) -> str:
    """Quote a string literal for DDL clauses that do not support parameter binding."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


class Warehouse:
    """Reads and writes tables in the target namespace, creating the namespace if needed."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        location = settings.target_location
        location_clause = f"LOCATION {quote_sql_string(location)}" if location else ""
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {settings.target_namespace} {location_clause}"
        )

    @cached_property
    def _folder(self) -> str:
        if self.settings.target_location:
            return self.settings.target_location.rstrip("/")
        metadata = self.spark.sql(
            f"DESCRIBE NAMESPACE {self.settings.target_namespace}"
        )
        return metadata.filter(col("info_name") == "Location").first()["info_value"]

    def full_name(self, table: str) -> str:
        return f"{self.settings.target_namespace}.{table}"

    def location(self, table: str) -> str:
        return f"{self._folder}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def read(self, table: str) -> DataFrame:
        """Read a table, re-registering data from an earlier session in the catalog if needed."""
        if not self.exists(table):
            recover_partition_swaps(self.spark, self._root(table))
            path = partition_folder(self._root(table), TABLE_NAME_COLUMN, table)
            if files.exists(self.spark, path):
                self.spark.catalog.createTable(
                    self.full_name(table), path, self.settings.table_format
                )
        return self.spark.table(self.full_name(table))

    def read_note(self, table: str, key: str) -> Any:
        """Return a table metadata value, or None. Values are in files that outlive the catalog."""
        return files.read_note(self.spark, self.location(f"{table}.{key}.json"))

    def write_note(self, table: str, key: str, value: Any) -> None:
        files.write_note(self.spark, self.location(f"{table}.{key}.json"), value)

    def written_by(self, table: str) -> str | None:
        """Return the ``run_id`` of the table's last overwrite."""
        return self.read_note(table, "run")

    def overwrite(
        self,
        table: str,
        df: DataFrame,
        *,
        replace_schema: bool = True,
        run_id: str | None = None,
    ) -> str:
        """Atomically overwrite a table and return its fully qualified name.

        Existing data stays readable until the write completes and is then deleted. If
        ``replace_schema`` is False, a schema mismatch raises ``SchemaError``.
        """
        name = self.full_name(table)
        if (
            not replace_schema
            and self.exists(table)
            and self.read(table).dtypes != df.dtypes
        ):
            raise SchemaError(
                f"{name} holds {self.read(table).dtypes}, not {df.dtypes}"
            )
        self.overwrite_together([table], df.withColumn(TABLE_NAME_COLUMN, lit(table)))
        if run_id != self.written_by(table):
            self.write_note(table, "run", run_id)
        return name

    def overwrite_together(
        self,
        tables: list[str],
        df: DataFrame,
        columns: dict[str, list[str]] | None = None,
    ) -> None:
        """Overwrite multiple tables in one pass, routing rows by ``TABLE_NAME_COLUMN``.

        ``columns`` maps table names to the columns they expose. Unlisted tables expose all columns.
        """
        table_format = self.settings.table_format
        root = self._root(tables[0])
        if table_format in PLAIN_FILE_FORMATS:
            overwrite_partitions(df, root, TABLE_NAME_COLUMN, tables, table_format)
        for table in tables:
            output = df.filter(col(TABLE_NAME_COLUMN) == table).drop(TABLE_NAME_COLUMN)
            output = output.select((columns or {}).get(table, "*"))
            if table_format in PLAIN_FILE_FORMATS:
                self._register(
                    table,
                    partition_folder(root, TABLE_NAME_COLUMN, table),
                    output.schema,
                )
            else:
                name = self.full_name(table)
                output.write.saveAsTable(
                    name, table_format, "overwrite", overwriteSchema=True
                )
            log.info("wrote %s", self.full_name(table))

    def show_as(self, view: str, table: str, columns: list[str]) -> None:
        """Create or replace a view over the given columns of a table."""
        self._forget(view, keep_view=True)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name(view)}"
            f" AS SELECT {', '.join(columns)} FROM {self.full_name(table)}"
        )

    def _root(self, table: str) -> str:
        return self.location(f"{table}.{self.settings.table_format}")

    def _description(self, table: str) -> dict:
        if not self.exists(table):
            return {}
        metadata = self.spark.sql(f"DESCRIBE EXTENDED {self.full_name(table)} AS JSON")
        return json.loads(metadata.first()[0])

    def _forget(self, table: str, *, keep_view: bool = False) -> None:
        object_type = (
            "VIEW" if self._description(table).get("type") == "VIEW" else "TABLE"
        )
        if object_type == "TABLE" or not keep_view:
            self.spark.sql(f"DROP {object_type} IF EXISTS {self.full_name(table)}")

    def _register(self, table: str, path: str, schema: StructType) -> None:
        """Register a table, replacing its catalog entry only if the location or schema changed."""
        name = self.full_name(table)
        uri = self._description(table).get("location")
        same_location = uri and files.qualify_path(self.spark, path) in (
            uri,
            unquote(uri),
        )
        if (
            same_location
            and self.read(table).schema.simpleString() == schema.simpleString()
        ):
            self.spark.catalog.refreshTable(name)
        else:
            self._forget(table)
            self.spark.catalog.createTable(
                name, path, self.settings.table_format, schema
            )

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        return self.spark.table(self.overwrite(table, df))
