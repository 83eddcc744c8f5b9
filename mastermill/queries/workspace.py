"""Shared query helpers for reading inputs and creating scratch output locations."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mastermill.jobs.target_tables import adopt_targets
from mastermill.model.staging import GENERAL_COLUMNS, SALES_TEXTS
from mastermill.model.targets import TARGETS, TargetTable
from mastermill.operators.projection import pack_columns
from mastermill.sources.folders import restore_folder
from mastermill.sources.scratch import new_scratch_path, temporary_folder
from mastermill.sources.store import TableStore
from mastermill.sources.tables import read_table, get_table_path

# Use a fixed load date so query results are comparable across runs.
LOAD_DATE = date(2025, 1, 15)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document archive without the sales texts, which are long and rarely needed."""
    return read_table(
        spark, data_dir, "material_docs", skip=[".".join(SALES_TEXTS.path)]
    )


def read_targets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the material, sales and unit tables."""
    return [read_table(spark, data_dir, target.table) for target in TARGETS]


def create_store(spark: SparkSession) -> TableStore:
    """Create an empty table store in the shared scratch directory."""
    return TableStore(spark, new_scratch_path(spark, "store"))


def create_store_with_targets(
    spark: SparkSession, data_dir: str, targets: Sequence[TargetTable] = TARGETS
) -> TableStore:
    """Create a store with ``targets`` initialized from the tables in ``data_dir``."""
    store = create_store(spark)
    adopt_targets(
        store, {target: get_table_path(data_dir, target.table) for target in targets}
    )
    return store


@contextmanager
def restored(files: DataFrame) -> Iterator[str]:
    """Restore the archived ``files`` to a temporary directory and yield its path."""
    with temporary_folder(files.sparkSession) as temp_dir:
        restore_folder(files, temp_dir)
        yield temp_dir


def with_general_values(stage: DataFrame) -> DataFrame:
    """Pack the general columns of each staging row into the ``general_values`` array."""
    return pack_columns(stage, GENERAL_COLUMNS, "general_values")
