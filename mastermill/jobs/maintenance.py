"""Table maintenance that upserts do not cover: rebuilds, pruning and compaction."""

from pyspark.sql import DataFrame

from mastermill.functions.predicates import is_distinct_from
from mastermill.jobs.running import job
from mastermill.jobs.target_tables import read_target, replace_target
from mastermill.model.market import DEFAULT_MARKET, Market
from mastermill.model.targets import MATERIAL, SALES_ORG, TARGETS, UNIT
from mastermill.plans.cleanup import find_obsolete_sales_rows, merge_duplicates
from mastermill.plans.current import rebuilt_materials
from mastermill.sources.scratch import materialize
from mastermill.sources.store import TableStore

PRUNED_SALES_ROWS = "pruned_sales_rows"


def rebuild_materials(
    store: TableStore, documents: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Rebuild the market's rows in the material table from the document archive."""
    with job(store, "rebuild_materials") as commit:
        other_markets = read_target(commit, MATERIAL).filter(
            is_distinct_from("countrycode", market.country)
        )
        replace_target(
            commit,
            MATERIAL,
            rebuilt_materials(documents, market).unionByName(other_markets),
        )
    return read_target(commit, MATERIAL)


def prune_sales_areas(
    store: TableStore, documents: DataFrame, country: str = DEFAULT_MARKET.country
) -> DataFrame:
    """Move sales rows no longer in the source to ``PRUNED_SALES_ROWS`` and return the rest."""
    with job(store, "prune_sales_areas") as commit:
        sales = read_target(commit, SALES_ORG)
        obsolete = commit.append(
            PRUNED_SALES_ROWS, find_obsolete_sales_rows(sales, documents, country)
        )
        remaining = sales.join(obsolete, list(SALES_ORG.key), "left_anti")
        replace_target(commit, SALES_ORG, remaining.selectExpr(*SALES_ORG.columns))
    return read_target(commit, SALES_ORG)


def compact_units(store: TableStore) -> DataFrame:
    """Merge duplicates in the unit table and return the new rows with ``merged_rows``."""
    with job(store, "compact_units") as commit:
        merged = materialize(merge_duplicates(read_target(commit, UNIT), UNIT))
        replace_target(commit, UNIT, merged.drop("merged_rows"))
    return merged


def compact_table(store: TableStore, table_name: str) -> DataFrame:
    """Compact a Parquet table fragmented by repeated appends, such as the ledger, into one folder.

    Target tables are instead rebucketed to suit their current size.
    """
    targets = {target.table: target for target in TARGETS}
    with job(store, "consolidate_table") as commit:
        if table_name in targets:
            replace_target(commit, targets[table_name], commit.read(table_name))
        else:
            commit.replace(table_name, commit.read(table_name).hint("rebalance"))
    return commit.read(table_name)
