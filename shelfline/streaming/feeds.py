"""Helpers for writing streams to tables.

Rows can arrive weeks late and must not be dropped, so feeds do not use watermarks. State is either
small or stored in a table, where each micro-batch reads and rewrites only the affected partitions.
Checkpoints are stored alongside the tables, and replaying a batch after a crash is idempotent.
Each batch reloads the raw tables it uses for lookups.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfline.operators.joins import union_by_name, filter_not_null
from shelfline.sources.scratch import materialize, scratch_scope
from shelfline.sources.updatable import UpdatableTable
from shelfline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Feed:
    """A streaming query that is ready to start, and a reader for its target table."""

    writer: DataStreamWriter
    launch: Callable[[DataStreamWriter], StreamingQuery]
    read: Callable[[], DataFrame]

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query with the given processing-time trigger interval."""
        return self.launch(self.writer.trigger(processingTime=interval))

    def catch_up(self) -> DataFrame:
        """Process all data received since the last run, then stop and return the target table."""
        self.launch(self.writer.trigger(availableNow=True)).awaitTermination()
        return self.read()


def _checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", warehouse.location(f"{table}_checkpoint")
    )


def create_append_feed(stream: DataFrame, warehouse: Warehouse, table: str) -> Feed:
    """Create a feed that appends each row exactly once, using the file sink's commit log."""
    name = warehouse.full_name(table)

    def read() -> DataFrame:
        warehouse.spark.catalog.refreshTable(name)
        return warehouse.read(table)

    return Feed(
        _checkpointed_writer(stream, warehouse, table)
        .format("parquet")
        .option("path", warehouse.location(table)),
        lambda writer: writer.toTable(name),
        read,
    )


def create_update_feed(
    stream: DataFrame, table: UpdatableTable, apply_batch: Callable[[DataFrame], None]
) -> Feed:
    """Pass each micro-batch of new or updated rows to ``apply_batch``, which must be idempotent."""
    spark = table.warehouse.spark

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            table.recover()
            apply_batch(materialize(batch, spark))

    writer = _checkpointed_writer(stream, table.warehouse, table.short_name).outputMode(
        "update"
    )
    return Feed(writer.foreachBatch(process_batch), DataStreamWriter.start, table.read)


def create_group_recompute_feed(
    stream: DataFrame,
    table: UpdatableTable,
    invalidated_keys: DataFrame,
    id_columns: list[str],
    recompute: Callable[[DataFrame, DataFrame], DataFrame],
) -> Feed:
    """Create a feed that recomputes each affected group from its full input history.

    The columns of the ``invalidated_keys`` stream define the grouping key. Its rows identify groups
    to recompute because their lookup data has arrived, possibly long after their input rows.

    Rows with a new ``id_columns`` key are appended to a history table partitioned like the target.
    ``recompute`` receives the affected group keys and their full history, which can contain
    duplicates that arrived in the same batch. Its result replaces the stored rows for those groups.
    """
    history = table.sibling("history", stream.schema)

    def apply_batch(batch: DataFrame) -> None:
        history.recover()
        history.add_missing(filter_not_null(batch, *id_columns), id_columns)
        affected_keys = materialize(batch.select(*invalidated_keys.columns).distinct())
        table.replace(
            affected_keys, recompute(affected_keys, history.matching(affected_keys))
        )

    return create_update_feed(
        union_by_name([stream, invalidated_keys]), table, apply_batch
    )
