"""Incrementally maintained marts and their change logs.

A merge finds unprocessed raw files, recomputes the part of the mart that they can affect, and diffs
it against the stored table. It then runs three idempotent steps: write the diff as the change log
of a numbered run, checkpoint that run and the files it covers, and apply the log. A merge that
fails after the checkpoint is resumed from its log.
"""

from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count_if, explode, lit

from shelfline.marts.graph import Marts
from shelfline.operators.joins import union_by_name
from shelfline.sources.deliveries import Delivery, Listing, list_files
from shelfline.sources.files import escape_glob
from shelfline.sources.scratch import scratch_scope
from shelfline.sources.updatable import Partitioning, UpdatableTable

COPY_COUNT_COLUMNS = ("copies_before", "copies_after")


@dataclass(frozen=True)
class MergeCheckpoint:
    """The latest run, whether its change log has been ``applied``, and the raw input it covers."""

    run: int = 0
    applied: bool = True
    files: Listing = field(default_factory=dict)
    received_before: str | None = None


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs in ``old`` and ``new``, with both counts."""
    tagged = new.withColumn("is_new", lit(True))
    # Skip the union if possible: it loses the new rows' partitioning and forces another shuffle.
    if not old.isEmpty():
        tagged = union_by_name([old.withColumn("is_new", lit(False)), tagged])
    old_count = count_if(~col("is_new"))
    new_count = count_if(col("is_new"))
    counts = tagged.groupBy(*old.columns).agg(
        old_count.alias(COPY_COUNT_COLUMNS[0]), new_count.alias(COPY_COUNT_COLUMNS[1])
    )
    return counts.filter(col(COPY_COUNT_COLUMNS[0]) != col(COPY_COUNT_COLUMNS[1]))


class IncrementalMart:
    """Keeps a table equal to a full rebuild of ``mart``, whatever order the raw rows arrive in.

    The tables in ``follows`` are expected to be append-only, and ``_affected`` determines which
    rows their new files affect. Any other change to them, or any change to a table in ``rests_on``,
    can affect every row; the whole mart is then diffed, but still only changes are written. A
    unique ``key`` that includes the partitioning column avoids full-row comparisons on write.
    """

    def __init__(
        self,
        marts: Marts,
        mart: str,
        table: str,
        partitioning: Partitioning,
        *,
        follows: tuple[str, ...] = (),
        rests_on: tuple[str, ...] = (),
        schema: str | None = None,
        key: tuple[str, ...] = (),
    ):
        self.marts = marts
        self.mart = mart
        self._follows = follows
        self._rests_on = rests_on
        self._key = key
        self._schema = schema or ", ".join(map(" ".join, marts[mart].dtypes))
        self.table = UpdatableTable(marts.warehouse, table, self._schema, partitioning)

    def _whole(self, marts: Marts) -> DataFrame:
        """Build the entire mart for a full load or a full diff."""
        return marts[self.mart]

    def _affected(
        self, marts: Marts, delivery: Delivery
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored rows that a delivery can affect and their recomputed replacements."""
        return self.table.read(), self._whole(marts)

    def progress(self) -> MergeCheckpoint:
        return MergeCheckpoint(
            **self.table.warehouse.read_note(self.table.short_name, "progress") or {}
        )

    def _note(self, checkpoint: MergeCheckpoint) -> None:
        self.table.warehouse.write_note(
            self.table.short_name, "progress", asdict(checkpoint)
        )

    def load(self, cutoff: datetime) -> None:
        """Rebuild the table from rows received before ``cutoff``, without writing a change log."""
        marts = self.marts.snapshot()
        run = self.progress().run
        files = list_files(marts.raw, [*self._follows, *self._rests_on])
        self._note(MergeCheckpoint(run))
        with scratch_scope(marts.spark):
            self.table.overwrite(self._whole(marts.as_of(cutoff)))
        self._note(
            MergeCheckpoint(run, files=files, received_before=cutoff.isoformat())
        )

    def merge(self) -> DataFrame:
        """Bring the table up to date and return the change log of the runs applied."""
        runs = []
        if not (checkpoint := self.progress()).applied:
            self.table.recover()
            runs.append(self._apply(checkpoint, resumed=True))
        with scratch_scope(self.marts.spark):
            if next_checkpoint := self._log_next_run(checkpoint):
                runs.append(self._apply(next_checkpoint))
        return self.log(runs)

    def merge_after_first_load(self) -> DataFrame:
        """Run ``merge``, after an initial load as of the cutoff if the table is new."""
        if not self.progress().files:
            self.load(self.marts.settings.cutoff)
        return self.merge()

    def log(self, runs: list[int] | None = None) -> DataFrame:
        """Read the change log for ``runs``, or for all runs by default.

        Each changed row includes its ``run`` and the ``COPY_COUNT_COLUMNS``.
        """
        runs = range(1, self.progress().run + 1) if runs is None else runs
        reader = self.marts.spark.read.schema(
            f"{self._schema}, {COPY_COUNT_COLUMNS[0]} bigint, {COPY_COUNT_COLUMNS[1]} bigint, run int"
        )
        if runs:
            reader = reader.option("basePath", self._log_folder())
        return reader.parquet(
            *(escape_glob(f"{self._log_folder()}/run={run}") for run in runs)
        )

    def _log_folder(self) -> str:
        return self.table.warehouse.location(f"{self.table.short_name}_changes")

    def _log_next_run(self, checkpoint: MergeCheckpoint) -> MergeCheckpoint | None:
        marts = self.marts.snapshot()
        files = list_files(marts.raw, [*self._follows, *self._rests_on])
        cutoff = checkpoint.received_before and datetime.fromisoformat(
            checkpoint.received_before
        )
        delivery = Delivery(marts.raw, checkpoint.files, files, cutoff)
        has_rewrites = any(map(delivery.rewritten, self._follows))
        if has_rewrites or any(map(delivery.changed, self._rests_on)):
            old, new = self.table.read(), self._whole(marts)
        elif cutoff or any(map(delivery.changed, self._follows)):
            old, new = self._affected(marts, delivery)
        else:
            return None
        next_checkpoint = MergeCheckpoint(
            checkpoint.run + 1, applied=False, files=files
        )
        changed_rows(old, new).write.parquet(
            f"{self._log_folder()}/run={next_checkpoint.run}", "overwrite"
        )
        self._note(next_checkpoint)
        return next_checkpoint

    def _apply(self, checkpoint: MergeCheckpoint, *, resumed: bool = False) -> int:
        change_log = self.log([checkpoint.run])
        columns = self.table.read().columns
        key = list(self._key) or columns
        max_copies_before, max_copies_after = change_log.select(
            *map(F.max, COPY_COUNT_COLUMNS)
        ).first()
        if (max_copies_before, max_copies_after) == (0, 1):
            if resumed:
                self.table.add_missing(change_log, key)
            else:
                self.table.append(change_log)
        elif max_copies_after is not None:
            copies = explode(
                array_repeat(lit(0), col(COPY_COUNT_COLUMNS[1]).cast("int"))
            )
            self.table.replace(
                change_log.select(*key),
                change_log.select(*columns, copies).select(*columns),
            )
        self._note(replace(checkpoint, applied=True))
        return checkpoint.run
