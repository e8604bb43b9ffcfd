"""Access to raw tables by logical name, independent of the storage backend."""

import copy
from abc import ABC, abstractmethod
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from shelfline.functions.clock import timestamp_literal
from shelfline.operators.joins import RowFilter, build_id_filter
from shelfline.settings import Settings
from shelfline.sources.files import escape_glob
from shelfline.sources.schemas import RAW_SCHEMAS, expected_types


class SchemaError(ValueError):
    """Raised when a table's columns or types do not match the expected schema."""


class RawTables(ABC):
    """Raw table reader. ``raw["app_visits"]`` returns the current data with its stored schema."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[str, DataFrame] | None = None
        self._filters: list[tuple[str, RowFilter]] = []

    @abstractmethod
    def _read(self, table: str) -> DataFrame: ...

    @abstractmethod
    def _follow(self, reader: DataStreamReader, table: str) -> DataFrame: ...

    def __getitem__(self, table: str) -> DataFrame:
        table_cache = self._opened if self.is_snapshot else {}
        if table not in table_cache:
            table_cache[table] = self._read(table)
        df = table_cache[table]
        for column, row_filter in self._filters:
            if column in df.columns:
                df = row_filter(df)
        return df

    @property
    def is_snapshot(self) -> bool:
        return self._opened is not None

    def snapshot(self) -> Self:
        """Return a per-job snapshot that reloads each table on first use and ignores later rows."""
        snapshot = copy.copy(self)
        snapshot._opened = {}
        return snapshot

    def _filtered(self, column: str, row_filter: RowFilter) -> Self:
        """Return a copy that applies ``row_filter`` to every table containing ``column``."""
        filtered = copy.copy(self)
        filtered._filters = [*self._filters, (column, row_filter)]
        return filtered

    def stream(self, table: str, max_batch_bytes: int) -> DataFrame:
        """Stream the table's existing and new rows using its declared schema."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
        return self._follow(reader, table)

    def as_of(self, cutoff: datetime) -> Self:
        """Keep rows received before ``cutoff``. Tables without ``received_at`` are unaffected."""
        before_cutoff = col("received_at") < timestamp_literal(cutoff)
        return self._filtered("received_at", lambda df: df.filter(before_cutoff))

    def of_ids(self, ids: DataFrame, column: str) -> Self:
        """Filter tables containing ``column`` to the given materialized IDs."""
        return self._filtered(column, build_id_filter(ids, column))

    def in_files(self, file_paths: set[str], column: str) -> Self:
        """Filter tables containing ``column`` to rows from the given source files."""
        predicate = col("_metadata.file_path").isin(file_paths)
        return self._filtered(column, lambda df: df.filter(predicate))

    def check_schemas(self) -> None:
        """Validate the raw schemas and raise ``SchemaError`` listing any mismatches."""
        errors = []
        for table in RAW_SCHEMAS:
            actual = dict(self[table].dtypes)
            errors += [
                f"{table}.{column} should be {expected} but is {actual.get(column, 'missing')}"
                for column, expected in expected_types(table).items()
                if actual.get(column) != expected
            ]
        if errors:
            raise SchemaError("; ".join(errors))


class FolderTables(RawTables):
    """Raw tables stored in a folder, each as a file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self._pattern = escape_glob(str(folder).rstrip("/"))

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._pattern}/{table}.parquet")

    def _follow(self, reader: DataStreamReader, table: str) -> DataFrame:
        # The file source only accepts a single file through a glob, hence the braces. The default
        # maxFileAge would also skip files more than a week older than the newest file seen.
        reader = reader.schema(RAW_SCHEMAS[table]).option("maxFileAge", "36500d")
        return reader.parquet(f"{self._pattern}/{{{table}.parquet}}")


class CatalogTables(RawTables):
    """Raw tables resolved in the catalog using the configured namespaces or name overrides."""

    def __init__(self, spark: SparkSession, settings: Settings):
        super().__init__(spark)
        self._settings = settings

    def _name(self, table: str) -> str:
        settings = self._settings
        is_recognition = table.startswith("rec_")
        namespace = (
            settings.recognition_namespace if is_recognition else settings.app_namespace
        )
        return settings.raw_names.get(table, f"{namespace}.{self._short_name(table)}")

    def _short_name(self, table: str) -> str:
        return table

    def _read(self, table: str) -> DataFrame:
        # Refresh the session's cached file listing to pick up files added by other writers.
        self.spark.catalog.refreshTable(self._name(table))
        return self.spark.table(self._name(table))

    def _follow(self, reader: DataStreamReader, table: str) -> DataFrame:
        typed_columns = [
            col(name).cast(dtype) for name, dtype in expected_types(table).items()
        ]
        return reader.table(self._name(table)).select(*typed_columns)


class ReplicaTables(CatalogTables):
    """Raw tables read from direct replicas of the app and recognition databases.

    Replica table names have no ``app_`` or ``rec_`` prefix. Tasks, products and library objects
    are stored in three separate tables instead of a single ``catalog_entries`` table.
    """

    _OTHER_NAMES = {
        "app_auto_responses": "automatic_responses",
        "app_product_questions": "products_questions",
    }

    def _short_name(self, table: str) -> str:
        return self._OTHER_NAMES.get(table, table.split("_", 1)[1])

    def _entries(
        self, table: str, kind: str, id_column: str, name_column: str
    ) -> DataFrame:
        return self[table].select(
            col(id_column).alias("entry_id"),
            lit(kind).alias("kind"),
            col(name_column).alias("name"),
            (
                "train_name"
                if kind == "product"
                else lit(None).cast("string").alias("train_name")
            ),
        )

    def _read(self, table: str) -> DataFrame:
        if table != "catalog_entries":
            return super()._read(table)
        tasks = self._entries("app_tasks", "task", "task_id", "task_name")
        products = self._entries("app_products", "product", "prod_id", "display_name")
        objects = self._entries(
            "rec_library_objects", "library_object", "library_object_id", "name"
        )
        return tasks.unionByName(products).unionByName(objects)
