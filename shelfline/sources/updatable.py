"""Inserts, updates and deletes on partitioned Parquet tables via dynamic partition overwrite."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StructType

from shelfline.functions.clock import week_start
from shelfline.operators.joins import anti_join, semi_join
from shelfline.settings import Settings
from shelfline.sources.files import exists
from shelfline.sources.partitions import (
    recover_partition_swaps,
    partition_folder,
    overwrite_and_find_unwritten,
)
from shelfline.sources.warehouse import Warehouse, quote_sql_string


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived from a table's key.

    The column name encodes the partitioning parameters, so opening a table with different
    parameters fails instead of writing rows to the wrong partitions.
    """

    name: str
    data_type: str
    value: Column


def partition_by_id_block(id_column: str, settings: Settings) -> Partitioning:
    """Partition by ID range, so recent IDs land in a few partitions that stop growing once full."""
    size = settings.ids_per_block
    return Partitioning(f"block_of_{size}", "bigint", expr(f"{id_column} div {size}"))


def partition_by_week(time_column: str) -> Partitioning:
    return Partitioning("week_start", "date", week_start(col(time_column)))


class UpdatableTable:
    """A single-writer catalog table whose updates modify only the affected partitions.

    Updates are idempotent and atomic per partition, so a job that fails partway through can
    safely be retried.
    """

    def __init__(
        self, warehouse: Warehouse, table: str, schema: str, partitioning: Partitioning
    ):
        self.warehouse = warehouse
        self.short_name = table
        self.name = warehouse.full_name(table)
        self._spark = warehouse.spark
        self._partitioning = partitioning
        self._location = warehouse.location(table)
        self.recover()
        if not warehouse.exists(table):
            self._register(schema)
        # The catalog may be new, or a writer may have crashed before registering a partition.
        if exists(self._spark, self._location):
            self._spark.catalog.recoverPartitions(self.name)

    def sibling(self, suffix: str, schema: StructType) -> "UpdatableTable":
        """Open or create an auxiliary table with the same namespace and partitioning."""
        ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in schema
        )
        name = f"{self.short_name}_{suffix}"
        return UpdatableTable(self.warehouse, name, ddl, self._partitioning)

    def recover(self) -> None:
        """Complete any partition swap interrupted by a job failure."""
        recover_partition_swaps(self._spark, self._location)
        if self.warehouse.exists(self.short_name):
            self._spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        return self._spark.table(self.name).drop(self._partitioning.name)

    def partition_sizes(self, count_column: str) -> DataFrame:
        """Return each partition value with its row count in ``count_column``."""
        partitions = self._spark.table(self.name).groupBy(self._partitioning.name)
        return partitions.agg(count("*").alias(count_column))

    def near(self, df: DataFrame) -> DataFrame:
        """Return all stored rows in the partitions that the rows of ``df`` map to."""
        return self._in(self._partitions_of(df))

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return stored rows matching ``keys`` on all its columns, using null-safe equality."""
        return semi_join(self.near(keys), keys, keys.columns, nulls_match=True)

    def add_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append rows whose key is not yet in the table, without modifying existing files."""
        existing = self.near(df)
        if existing.inputFiles():
            df = anti_join(df, existing, key, nulls_match=True)
        self.append(df)

    def append(self, df: DataFrame) -> None:
        """Append rows known to be new. Use ``add_missing`` for an idempotent insert."""
        self._insert(df, overwrite=False)

    def replace(self, keys: DataFrame, df: DataFrame) -> None:
        """Delete rows matching ``keys`` and insert ``df``. Every inserted row must match a key."""
        partitions = self._partitions_of(keys)
        if not self._in(partitions).inputFiles():
            self._insert(df, overwrite=True)
        else:
            unchanged = anti_join(
                self._in(partitions), keys, keys.columns, nulls_match=True
            )
            self._rewrite(partitions, unchanged.unionByName(df))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        if self.read().isEmpty():
            self._insert(df, overwrite=True)
        else:
            self._rewrite(self._partitions_of(self.read()), df)

    def _register(self, schema: str) -> None:
        column = self._partitioning
        self._spark.sql(
            f"CREATE TABLE {self.name} ({schema}, {column.name} {column.data_type}) USING parquet"
            f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({column.name})"
            f" LOCATION {quote_sql_string(self._location)}"
        )

    def _partitions_of(self, df: DataFrame) -> set:
        return {
            row[0] for row in df.select(self._partitioning.value).distinct().collect()
        }

    def _in(self, partitions: set) -> DataFrame:
        column = col(self._partitioning.name)
        predicate = column.isin(partitions - {None})
        if None in partitions:
            predicate |= column.isNull()
        return (
            self._spark.table(self.name).filter(predicate).drop(self._partitioning.name)
        )

    def _insert(self, df: DataFrame, *, overwrite: bool) -> None:
        partition = self._partitioning
        output = df.select(*self.read().columns, partition.value.alias(partition.name))
        # Rebalance to avoid small files while still splitting oversized partitions.
        output.hint("rebalance", partition.name).write.insertInto(self.name, overwrite)

    def _rewrite(self, partitions: set, df: DataFrame) -> None:
        column = self._partitioning.name
        insert = partial(self._insert, df, overwrite=True)
        for stale_partition in overwrite_and_find_unwritten(
            self._spark, self._location, column, partitions, insert
        ):
            path = partition_folder(self._location, column, stale_partition)
            self._spark.createDataFrame([], df.schema).limit(0).write.parquet(
                path, "overwrite"
            )
            self._spark.catalog.refreshTable(self.name)
