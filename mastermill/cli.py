"""Run the loads and queries from the command line."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastermill.jobs import database_load, flattening, salvage, staging, withdrawal
from mastermill.jobs.folder_load import LEDGER, load_folder, read_load_log
from mastermill.jobs.maintenance import compact_table
from mastermill.jobs.running import today
from mastermill.jobs.stage_load import summarize_load_changes, load_stage
from mastermill.jobs.target_tables import adopt_targets, read_target
from mastermill.model.documents import ENVELOPE_KEY
from mastermill.model.market import DEFAULT_MARKET, Market
from mastermill.model.staging import DESKTOP_HEADERS
from mastermill.model.targets import TARGETS
from mastermill.queries import discover_queries
from mastermill.reports.load_log import summarize_runs
from mastermill.session import build_session
from mastermill.sources.database import Database
from mastermill.sources.envelopes import read_json_lines
from mastermill.sources.folders import list_folder
from mastermill.sources.store import TableStore
from mastermill.streaming.loads import FILES_PER_BATCH, follow_folder

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then print its result or write it to ``--output``."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("mastermill").setLevel(logging.INFO)
    result = options.command(
        SparkSession.getActiveSession() or build_session(), options
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _load_folder(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load new JSON files from a folder into the three target tables."""
    outcomes = load_folder(
        spark,
        options.folder,
        options.store,
        options.load_date,
        options.market,
        options.redo,
    )
    return outcomes.groupBy("status", "reason").count()


def _stream_folder(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stream JSON files into the three target tables as they arrive."""
    store = TableStore(spark, options.store)
    follow_folder(
        store,
        options.folder,
        options.files_per_batch,
        market=options.market,
        interval=options.every,
    ).awaitTermination()
    return store.run_log()


def _load_database(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load new JSON files from a folder into a database, one transaction per file."""
    database = options.connection
    if options.create_tables:
        database_load.create_tables(spark, database)
    files = list_folder(spark, options.folder)
    outcomes = database_load.load_database(
        database, files, options.load_date, options.market
    )
    return outcomes.groupBy("status", "reason").count()


def _stage(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Overwrite the staging table with the contents of a folder."""
    store = TableStore(spark, options.store)
    market = options.market
    if options.format == "json-lines":
        documents = read_json_lines(spark, options.folder)
        return staging.stage_documents(store, documents, market, options.outer)
    files = list_folder(spark, options.folder)
    if options.format == "csv":
        return staging.import_stage(store, files)
    reload_stage = (
        staging.reload_outer_stage if options.outer else staging.reload_market_stage
    )
    return reload_stage(store, files, market)


def _rollback(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Roll back loaded files whose names match a regex, and count the changed rows."""
    store = TableStore(spark, options.store)
    before = store.snapshot()
    matched_files = before.read(LEDGER).filter(F.col("filename").rlike(options.pattern))
    return withdrawal.diff_targets(
        before, withdrawal.rollback_files(store, matched_files)
    )


def _salvage(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest valid documents from a folder, even from files that also contain invalid ones."""
    store = TableStore(spark, options.store)
    files = list_folder(spark, options.folder)
    report = salvage.salvage_report(salvage.salvage_documents(store, files))
    return report.groupBy("outcome", "bad_path").count()


def _flatten(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Flatten JSON files of any schema into one row per document, without exploding arrays."""
    store = TableStore(spark, options.store)
    files = list_folder(spark, options.folder)
    flattening.flatten_to_cells(store, files, options.root, options.drop)
    return flattening.read_flat_table(store.snapshot())


def _load_stage(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Upsert the staging table into the three target tables."""
    store = TableStore(spark, options.store)
    before = store.snapshot()
    return summarize_load_changes(
        before, load_stage(store, before.read(staging.STAGE), options.load_date)
    )


def _adopt(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Bootstrap the three target tables from existing Parquet tables."""
    store = TableStore(spark, options.store)
    adopt_targets(store, {target: getattr(options, target.table) for target in TARGETS})
    return store.run_log()


def _runs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Summarise the runs that have loaded files into a store, latest first."""
    runs = summarize_runs(read_load_log(TableStore(spark, options.store)))
    return runs.orderBy("run_id", ascending=False).drop(
        "stopped", "busy_micros", "slowest_file"
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact a table fragmented by repeated appends into one folder."""
    return compact_table(TableStore(spark, options.store), options.table)


def _show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read a published table."""
    snapshot = TableStore(spark, options.store).snapshot(options.version)
    targets = {target.table: target for target in TARGETS}
    if options.table in targets:
        return read_target(snapshot, targets[options.table])
    return snapshot.read(options.table)


def _export_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Overwrite a database table's rows with a published table, such as the wide staging table."""
    df = _show(spark, options)
    options.connection.reload(options.database_table, df)
    return df.selectExpr("count(*) AS exported_rows")


def _export_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the staging table as CSV files in the store."""
    store = TableStore(spark, options.store)
    headers = DESKTOP_HEADERS if options.desktop_headers else None
    return staging.export_stage(store, store.read(staging.STAGE), headers)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query against a data directory."""
    return discover_queries()[options.name](spark, options.data_dir)


def _read_market(path: str) -> Market:
    return Market.from_settings(json.loads(Path(path).read_text()))


def _read_connection(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text()))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mastermill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    shared_args = {
        "folder": {"help": "the folder of delivered files"},
        "store": {"help": "the root of the table store"},
        "connection": {
            "type": _read_connection,
            "help": "a JSON file with url and properties",
        },
        "--version": {"type": int, "help": "default: the latest"},
        "--market": {
            "type": _read_market,
            "default": DEFAULT_MARKET,
            "help": "a JSON file",
        },
        "--load-date": {
            "type": date.fromisoformat,
            "default": today(),
            "help": "default: today",
        },
        "--output": {"help": "write the result to this new Parquet folder"},
    }

    def add_command(
        name: str, command: Command, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in (*arg_names, "--output"):
            subparser.add_argument(arg_name, **shared_args.get(arg_name, {}))
        return subparser

    load = add_command(
        "load-folder", _load_folder, "folder", "store", "--market", "--load-date"
    )
    load.add_argument("--redo", choices=("nothing", "failed", "all"), default="nothing")

    stream = add_command("follow-folder", _stream_folder, "folder", "store", "--market")
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.add_argument(
        "--every", help="keep running, with a batch every e.g. '1 minute'"
    )

    database = add_command(
        "load-database",
        _load_database,
        "folder",
        "connection",
        "--market",
        "--load-date",
    )
    database.add_argument("--create-tables", action="store_true")

    stage = add_command("stage", _stage, "folder", "store", "--market")
    stage.add_argument(
        "--format", choices=("json", "json-lines", "csv"), default="json"
    )
    stage.add_argument(
        "--outer", action="store_true", help="keep unmatched branches of JSON"
    )

    flatten = add_command("flatten", _flatten, "folder", "store")
    flatten.add_argument(
        "--root", nargs="*", default=[ENVELOPE_KEY], help="keys down to the list"
    )
    flatten.add_argument(
        "--drop", nargs="*", default=[], help="dotted paths, which must occur"
    )

    add_command("export-csv", _export_csv, "store").add_argument(
        "--desktop-headers", action="store_true"
    )
    add_command("salvage", _salvage, "folder", "store")
    add_command("withdraw", _rollback, "store", "pattern")
    add_command("load-stage", _load_stage, "store", "--load-date")
    add_command("adopt", _adopt, "store", *(target.table for target in TARGETS))
    add_command("runs", _runs, "store")
    add_command("consolidate", _compact, "store", "table")
    add_command("show", _show, "store", "table", "--version")
    add_command(
        "export-table",
        _export_table,
        "store",
        "table",
        "connection",
        "database_table",
        "--version",
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir")
    return parser
