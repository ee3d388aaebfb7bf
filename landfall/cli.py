"""Command-line interface; see ``python -m landfall --help``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import plans
from landfall.errors import LandfallError
from landfall.operators.profiling import preview_table, profile_table
from landfall.schema.model import FORMATS
from landfall.session import build_session
from landfall.sinks.compaction import compact_table
from landfall.sinks.files import export_csv_shards
from landfall.sinks.tables import read_table
from landfall.sinks.web_snapshot import NULL_MARKERS, snapshot_csv
from landfall.sources import web
from landfall.streaming.folders import DEFAULT_FILES_PER_BATCH
from landfall.streaming.ingest import BRONZE_READ_OPTIONS, FolderIngest

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the functions in ``landfall.plans`` that take ``(spark, data_dir)``, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = (import_module(module.name) for module in module_infos)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    try:
        args.run(args)
    except LandfallError as error:
        parser.exit(1, f"landfall: {error}\n")


def _ingest(args: argparse.Namespace) -> None:
    options = replace(
        BRONZE_READ_OPTIONS,
        file_format=args.format,
        hints=args.hints,
        infer_types=not args.as_text,
    )
    locations = args.folder, args.table, args.state
    ingest = FolderIngest(
        _get_or_create_session(args),
        *locations,
        options,
        args.files_per_batch,
        args.table_format,
    )
    if args.every:
        ingest.start(args.every).query.awaitTermination()
        return
    batches = ingest.run()
    n_rows = sum(b.n_rows for b in batches)
    n_files = sum(b.n_files for b in batches)
    print(
        f"Added {n_rows} rows from {n_files} files; {args.table} has {ingest.read().count()}."
    )


def _snapshot(args: argparse.Namespace) -> None:
    urls = _get_or_create_session(args).createDataFrame(
        enumerate(args.urls), "fetch_id long, url string"
    )
    requests = urls.withColumn("fetched_at", F.current_timestamp())
    downloads = web.fetch_urls(
        requests, f"{args.table}_downloads", transport=web.http_get
    )
    snapshot = snapshot_csv(downloads, args.table, args.missing, args.table_format)
    print(f"{args.table} has {snapshot.rows.count()} rows.")
    if (
        failed := downloads.where(~web.is_successful())
        .select("url", "outcome")
        .collect()
    ):
        raise LandfallError(
            "; ".join(f"{url} was not refreshed ({outcome})" for url, outcome in failed)
        )


def _export(args: argparse.Namespace) -> None:
    files = export_csv_shards(
        read_table(_get_or_create_session(args), args.table), args.folder, args.files
    )
    print(f"Wrote {files.count()} files to {args.folder}.")


def _compact(args: argparse.Namespace) -> None:
    old_location = compact_table(
        _get_or_create_session(args), args.table, F.col(args.date).cast("date")
    )
    print(f"{args.table} no longer uses {old_location}.")


def _inspect(args: argparse.Namespace) -> None:
    spark = _get_or_create_session(args)
    sample = preview_table(spark, args.table)
    profile_table(spark, args.table).show(len(sample.columns), truncate=False)
    sample.show()


def _plan(args: argparse.Namespace) -> None:
    result = discover_plans()[args.name](_get_or_create_session(args), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _list_plans(args: argparse.Namespace) -> None:
    for name, plan in sorted(discover_plans().items()):
        print(f"{name:30} {inspect.getdoc(plan).splitlines()[0]}")


def _get_or_create_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landfall")
    parser.add_argument("--master", help="Spark master; by default the configured one")
    subparsers = parser.add_subparsers(required=True)

    ingest_parser = subparsers.add_parser(
        "ingest", help="load a folder's new files into a bronze table"
    )
    ingest_parser.add_argument("folder")
    ingest_parser.add_argument(
        "table", help="schema.table; both are created if missing"
    )
    ingest_parser.add_argument(
        "state", help="folder for this ingest's progress and schema"
    )
    ingest_parser.add_argument(
        "--format", choices=FORMATS, help="by default told from the file names"
    )
    ingest_parser.add_argument(
        "--hints", default="", help="declared types, such as 'id long, ok boolean'"
    )
    ingest_parser.add_argument("--as-text", action="store_true", help="infer no types")
    ingest_parser.add_argument(
        "--files-per-batch", type=int, default=DEFAULT_FILES_PER_BATCH
    )
    ingest_parser.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep looking for files"
    )
    ingest_parser.set_defaults(run=_ingest)

    snapshot_parser = subparsers.add_parser(
        "snapshot", help="overwrite a table with CSV files from the web"
    )
    snapshot_parser.add_argument("table")
    snapshot_parser.add_argument("urls", nargs="+", metavar="url")
    snapshot_parser.add_argument(
        "--missing", nargs="*", default=NULL_MARKERS, help="texts for null"
    )
    snapshot_parser.set_defaults(run=_snapshot)
    for subparser in (ingest_parser, snapshot_parser):
        subparser.add_argument(
            "--table-format", default="parquet", help="such as parquet or orc"
        )

    export_parser = subparsers.add_parser(
        "export", help="replace a folder by a table's rows as CSV files"
    )
    export_parser.add_argument("table")
    export_parser.add_argument("folder")
    export_parser.add_argument("--files", type=int, help="by default one for each task")
    export_parser.set_defaults(run=_export)

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite a table into a few large files per day"
    )
    compact_parser.add_argument("table")
    compact_parser.add_argument(
        "--date", default="load_date", help="the column that tells the day"
    )
    compact_parser.set_defaults(run=_compact)

    inspect_parser = subparsers.add_parser(
        "inspect", help="profile a table and show some rows"
    )
    inspect_parser.add_argument("table")
    inspect_parser.set_defaults(run=_inspect)

    plan_parser = subparsers.add_parser(
        "plan", help="run a plan on a folder of input tables"
    )
    plan_parser.add_argument("name", choices=sorted(discover_plans()), metavar="name")
    plan_parser.add_argument("data_dir")
    plan_parser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    plan_parser.set_defaults(run=_plan)

    subparsers.add_parser("plans", help="list the plans").set_defaults(run=_list_plans)
    return parser
