"""Fault injection to verify on real storage that the folder load survives a mid-commit crash."""

from datetime import date

from pyspark.sql import SparkSession

from mastermill.jobs.folder_load import load_folder
from mastermill.model.market import DEFAULT_MARKET, Market
from mastermill.sources.store import Snapshot, TableStore


class _SimulatedCrashError(Exception):
    pass


def crash_before_publishing(
    spark: SparkSession,
    landing_dir: str,
    store_path: str,
    load_date: date,
    market: Market = DEFAULT_MARKET,
) -> bool:
    """Crash a load after it writes its tables and verify the published snapshot is unchanged.

    Returns True if the crash was triggered, or False if there were no new files to load.
    """

    def simulate_crash(_: Snapshot) -> None:
        raise _SimulatedCrashError

    before = TableStore(spark, store_path).snapshot()
    try:
        load_folder(
            spark,
            landing_dir,
            store_path,
            load_date,
            market,
            before_publish=simulate_crash,
        )
    except _SimulatedCrashError:
        if TableStore(spark, store_path).snapshot() != before:
            raise RuntimeError(
                f"a load that never published changed {store_path}"
            ) from None
        return True
    return False
