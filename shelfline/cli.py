"""Command-line interface to describe jobs, refresh or update the marts, or run a single job."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from shelfline.marts.graph import Marts, StoredMarts
from shelfline.plans.merges import IncrementalRefresh
from shelfline.plans.refresh import refresh
from shelfline.registry import JOBS
from shelfline.session import start_session
from shelfline.settings import Settings
from shelfline.sources.raw import CatalogTables, FolderTables, RawTables, ReplicaTables
from shelfline.sources.scratch import scratch_scope


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--settings", type=Path, help="TOML file with fields of Settings"
    )
    common_parser.add_argument(
        "--cutoff", type=datetime.fromisoformat, help="overrides the file's cutoff"
    )
    source_group = common_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--folder", help="read <table>.parquet from here instead of the catalog"
    )
    source_group.add_argument(
        "--replicas", action="store_true", help="read direct database replicas"
    )

    parser = argparse.ArgumentParser(prog="shelfline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    describe_parser = subparsers.add_parser(
        "describe", help="explain one job and its result"
    )
    describe_parser.add_argument("job", choices=JOBS, metavar="job")
    refresh_parser = subparsers.add_parser(
        "refresh", parents=[common_parser], help="overwrite all nine marts"
    )
    refresh_parser.add_argument(
        "--check-schemas", action="store_true", help="first check the raw columns"
    )
    refresh_parser.add_argument(
        "--run-id", help="a restart with the same id skips the finished marts"
    )
    subparsers.add_parser(
        "update",
        parents=[common_parser],
        help="merge new raw files into all nine marts",
    )
    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--stored", action="store_true", help="start from the last refresh's marts"
    )
    run_parser.add_argument(
        "--save-as", metavar="TABLE", help="store the result instead of showing it"
    )
    return parser


def _settings(args: argparse.Namespace) -> Settings:
    toml_text = args.settings.read_text(encoding="utf-8") if args.settings else ""
    settings = Settings(**tomllib.loads(toml_text))
    return replace(settings, cutoff=args.cutoff or settings.cutoff)


def _create_raw_tables(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> RawTables:
    if args.folder:
        return FolderTables(spark, args.folder)
    return (ReplicaTables if args.replicas else CatalogTables)(spark, settings)


def _run_job(marts: Marts, job_name: str, save_as: str | None) -> None:
    with scratch_scope(marts.spark):
        result_df = JOBS[job_name](marts.spark, marts)
        if save_as:
            print(marts.warehouse.overwrite(save_as, result_df))
        else:
            result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "describe":
        print(inspect.getdoc(JOBS[args.job]))
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfline").setLevel(logging.INFO)
    settings = _settings(args)
    spark = SparkSession.getActiveSession() or start_session()
    raw = _create_raw_tables(spark, args, settings)
    if args.command == "refresh":
        if args.check_schemas:
            raw.check_schemas()
        refresh(spark, settings, raw, run_id=args.run_id, on_written=print)
    elif args.command == "update":
        with scratch_scope(spark):
            IncrementalRefresh(Marts(raw, settings)).catch_up().show()
    else:
        marts = (StoredMarts if args.stored else Marts)(raw, settings)
        _run_job(marts, args.job, args.save_as)
