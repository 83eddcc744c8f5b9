"""Main job: load a folder of JSON files into the three target tables."""

from collections.abc import Callable
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from mastermill.functions.sql import literal
from mastermill.jobs.running import job
from mastermill.jobs.target_tables import merge_changes
from mastermill.model.market import DEFAULT_MARKET, Market
from mastermill.operators.parallel import run_concurrently
from mastermill.plans.offers import build_changes
from mastermill.plans.outcomes import FAILED, file_offers, file_outcomes
from mastermill.plans.staging import market_pools
from mastermill.sources.folders import list_folder, with_bodies
from mastermill.sources.scratch import materialize, temporary_folder
from mastermill.sources.store import Commit, Snapshot, TableStore

LEDGER = "file_ledger"
QUARANTINE = "quarantined_files"

# Each file's candidate target rows (offers), retained so that the file can be rolled back.
JOURNAL = "offer_journal"

ReprocessMode = Literal["nothing", "failed", "all"]


def load_folder(
    spark: SparkSession,
    landing_dir: str,
    store_path: str,
    load_date: date,
    market: Market = DEFAULT_MARKET,
    redo: ReprocessMode = "nothing",
    before_publish: Callable[[Snapshot], None] | None = None,
) -> DataFrame:
    """Load each new file in ``landing_dir`` atomically into the targets at ``store_path``.

    The targets, the ledger of processed files and the quarantine are published in one commit, so
    the job is safe to rerun after a crash.

    Args:
        spark: The Spark session.
        landing_dir: Folder containing the input files.
        store_path: Root of the table store that holds the targets.
        load_date: Date recorded on inserted and updated rows.
        market: The country and its code lists.
        redo: Which previously processed files to reprocess.
        before_publish: Hook called with the pending snapshot. It can abort the run by raising.

    Returns:
        The outcome of every file processed in this run.
    """
    store = TableStore(spark, store_path)
    with job(store, "load_folder") as commit, temporary_folder(spark) as temp_dir:
        files = list_folder(spark, landing_dir)
        if LEDGER in commit and redo != "all":
            processed_files = read_ledger(commit, market)
            if redo == "failed":
                processed_files = processed_files.filter(f"NOT {FAILED}")
            files = files.join(processed_files, "filename", "left_anti")
        files = materialize(files, temp_dir)
        if LEDGER in commit and files.isEmpty():
            return commit.read(LEDGER).limit(0)
        outcomes = load_files(commit, files, load_date, market, merge_changes)
        if before_publish is not None:
            before_publish(commit)
    return outcomes


def read_ledger(snapshot: Snapshot, market: Market) -> DataFrame:
    """Read one market's ledger. Markets that share a store load every file independently."""
    return snapshot.read(LEDGER).filter(f"countrycode = {literal(market.country)}")


def load_files(
    commit: Commit,
    files: DataFrame,
    load_date: date,
    market: Market,
    write_changes: Callable[[Commit, DataFrame], None],
) -> DataFrame:
    """Stage, validate and apply ``files`` within ``commit``, and return their ledger rows.

    The JSON is parsed once into each file's distinct candidate rows, which later steps reuse.
    """
    candidates = file_offers(market_pools(with_bodies(files), market), market.country)
    version_expr = f"{commit.version}L AS version"
    candidates = commit.append(JOURNAL, candidates.selectExpr("*", version_expr))
    outcomes = commit.append(
        LEDGER,
        file_outcomes(candidates).selectExpr(
            "*",
            f"{literal(market.country)} AS countrycode",
            f"DATE '{load_date.isoformat()}' AS load_date",
            version_expr,
        ),
    )
    failures = outcomes.filter(FAILED).select("filename", "status", "reason", "version")

    def update_targets() -> None:
        valid_rows = candidates.filter("target IS NOT NULL").join(
            failures, "filename", "left_anti"
        )
        write_changes(commit, build_changes(valid_rows, load_date))

    def quarantine_failed_files() -> None:
        failed_files = with_bodies(files.join(failures, "filename"))
        commit.append(QUARANTINE, failed_files.select(*failures.columns, "body"))

    run_concurrently(commit.spark, [update_targets, quarantine_failed_files])
    return outcomes


def read_load_log(store: TableStore) -> DataFrame:
    """Return each file's processing times in the schema expected by ``reports.load_log``.

    Files in the same run are loaded together, so they share its start and end times.
    """
    runs = store.run_log().filter("step = job")
    processed_files = store.read(LEDGER).join(runs, "version")
    return processed_files.selectExpr(
        "version AS run_id", "filename", "started_at", "ended_at"
    )
