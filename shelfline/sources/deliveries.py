"""Detect new rows in raw tables using file metadata rather than row timestamps."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, unix_millis

from shelfline.functions.clock import timestamp_literal
from shelfline.operators.joins import semi_join, union_by_name
from shelfline.sources.files import escape_glob
from shelfline.sources.raw import RawTables

# Table name -> file path -> file version (size and modification time).
Listing = dict[str, dict[str, str]]

_INDEX_COLUMNS = ("table", "file", "block")


def list_files(raw: RawTables, tables: Sequence[str]) -> Listing:
    """List the data files of the given tables in a snapshot without opening them."""
    version = concat_ws("@", "length", unix_millis("modificationTime"))
    listing = {table: {} for table in tables}
    metadata_dfs = []
    for table in tables:
        paths = [escape_glob(unquote(path)) for path in raw[table].inputFiles()]
        if paths:
            files = raw.spark.read.format("binaryFile").load(paths)
            metadata_df = files.select(lit(table), "_metadata.file_path", version)
            metadata_dfs.append(metadata_df.toDF("table", "path", "version"))
        elif not raw[table].isEmpty():
            raise ValueError(
                f"{table} is not stored in files, so its new rows cannot be told apart"
            )
    for table, path, version in (
        union_by_name(metadata_dfs).collect() if metadata_dfs else []
    ):
        listing[table][path] = version
    return listing


@dataclass(frozen=True)
class Delivery:
    """The incremental data added to the raw tables between two file listings.

    Attributes:
        held_back_from: Rows received at or after this time count as new, even in known files.
    """

    raw: RawTables
    before: Listing
    now: Listing
    held_back_from: datetime | None = None

    def changed(self, table: str) -> bool:
        return self.before.get(table) != self.now[table]

    def rewritten(self, table: str) -> bool:
        """Return whether a known file was deleted or modified, so existing rows may have changed.

        Also true if the table is missing from the previous listing.
        """
        return (
            table not in self.before
            or not self.before[table].items() <= self.now[table].items()
        )

    def __getitem__(self, table: str) -> DataFrame:
        """Return a table's new rows. Spark prunes known files without opening them."""
        is_new = col("_metadata.file_path").isin(
            self.now[table].keys() - self.before[table]
        )
        if self.held_back_from:
            is_new |= col("received_at") >= timestamp_literal(self.held_back_from)
        return self.raw[table].filter(is_new)


@dataclass(frozen=True)
class FileIndex:
    """An index of the id blocks in each raw file, used to prune files during a merge.

    Parquet min/max statistics are not enough: one outlier id makes a file's range overlap all the
    others. The index is append-only, and duplicate or stale entries are harmless.
    """

    spark: SparkSession
    folder: str
    block: Column

    def add(self, source: RawTables | Delivery, tables: Sequence[str]) -> None:
        entries = union_by_name(
            source[table]
            .select(lit(table), "_metadata.file_path", self.block)
            .toDF(*_INDEX_COLUMNS)
            for table in tables
        )
        entries.distinct().write.parquet(self.folder, "append")

    def files_near(self, ids: DataFrame, parent: str | None = None) -> set[str]:
        """Return the files that share an id block with ``ids``.

        If ``parent`` is given, only blocks that also occur in that table are considered.
        """
        reader = self.spark.read.schema("table string, file string, block bigint")
        entries = reader.parquet(escape_glob(self.folder))
        blocks = ids.select(self.block.alias("block")).distinct()
        if parent:
            blocks = semi_join(blocks, entries.filter(col("table") == parent), "block")
        matching_entries = semi_join(entries, blocks, "block", nulls_match=True)
        return {
            file for (file,) in matching_entries.select("file").distinct().collect()
        }
