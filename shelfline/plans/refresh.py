"""Full refresh: rebuild all nine marts from the raw tables and overwrite them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelfline.marts.graph import MART_NAMES, Marts
from shelfline.operators.joins import union_by_name
from shelfline.settings import Settings
from shelfline.sources.raw import CatalogTables, RawTables
from shelfline.sources.scratch import scratch_scope
from shelfline.sources.warehouse import Warehouse


def refresh(
    spark: SparkSession,
    settings: Settings | None = None,
    raw: RawTables | None = None,
    *,
    run_id: str | None = None,
    on_written: Callable[[str], None] | None = None,
) -> list[str]:
    """Overwrite the nine marts sequentially and return the fully qualified names of those written.

    No mart is built from another stored mart, so existing target data does not affect the result,
    and an interrupted refresh can be recovered by rerunning it.

    Args:
        raw: Raw input tables. Defaults to the catalog namespaces in ``settings``.
        run_id: Identifier for this refresh, such as its scheduled date. Each completed table is
            tagged with it, and a restart with the same id skips those tables.
        on_written: Callback invoked with each table's fully qualified name once it is written.
    """
    settings = settings or Settings()
    marts = Marts(raw or CatalogTables(spark, settings), settings).snapshot()
    warehouse, written_tables = marts.warehouse, []
    with scratch_scope(spark):
        for name in MART_NAMES:
            if run_id and warehouse.written_by(name) == run_id:
                continue
            written_tables.append(warehouse.overwrite(name, marts[name], run_id=run_id))
            if on_written:
                on_written(written_tables[-1])
    return written_tables


def describe_stored_marts(warehouse: Warehouse) -> DataFrame:
    """Return each mart's name, row count and column names, as read back from the catalog."""
    tables = {name: warehouse.read(name) for name in MART_NAMES}
    return union_by_name(
        table.select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(",".join(table.columns)).alias("column_names"),
        )
        for name, table in tables.items()
    )
