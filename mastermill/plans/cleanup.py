"""Clean up obsolete and duplicate rows left by upserts, which never delete or match null keys."""

from pyspark.sql import DataFrame

from mastermill.functions.lists import flatten_entries
from mastermill.functions.predicates import is_flagged
from mastermill.functions.sql import columns, literal, row_of
from mastermill.model.staging import CHAINS
from mastermill.model.targets import CREATED_DATE_COLUMN, NULL_PLACEHOLDER, TargetTable
from mastermill.operators.joins import join_on_key
from mastermill.plans.current import get_latest_per_material


def find_obsolete_sales_rows(
    sales_df: DataFrame, documents: DataFrame, country: str
) -> DataFrame:
    """Return the country's sales rows whose material is in the source but whose sales area is gone.

    As in the load, organisations and channels are paired regardless of their parents. Deleted
    documents and chains provide no sales areas, and placeholder rows are never obsolete.
    """
    chains = flatten_entries(
        CHAINS.path, {"channel": "distributionchannel", "deleted": "deleted"}
    )
    is_deleted = f"{is_flagged('generaldata.deleted')} OR {is_flagged('chain.deleted')}"
    area_exprs = {
        "orgs": "coalesce(array_compact(sales.salesorg), array())",
        "channels": f"array_compact(filter({chains}, chain -> NOT ({is_deleted})).channel)",
    }
    # A material number has one current document per source system, so these arrays stay small.
    current_areas_df = (
        get_latest_per_material(documents, area_exprs)
        .groupBy("materialnumber")
        .agg(*columns(offers=f"collect_set({row_of(area_exprs)})"))
    )
    exists_in_source = (
        "exists(offers, offer -> array_contains(offer.orgs, sales_org) "
        "AND array_contains(offer.channels, sales_distributionchannel))"
    )
    country_sales_df = sales_df.filter(
        f"countrycode = {literal(country)} AND sales_org != {literal(NULL_PLACEHOLDER)}"
    )
    return (
        join_on_key(country_sales_df, current_areas_df, ["materialnumber"])
        .filter(f"NOT {exists_in_source}")
        .drop("offers")
    )


def merge_duplicates(df: DataFrame, target: TargetTable) -> DataFrame:
    """Merge rows that differ only in filename and load dates, counting them in ``merged_rows``."""
    return (
        df.groupBy(*target.key, *target.values)
        .agg(
            *columns(
                first_load=f"min({CREATED_DATE_COLUMN})",
                last_load=f"max({row_of([target.updated, 'filename'])})",
                merged_rows="count(*)",
            )
        )
        .selectExpr("*", f"first_load AS {CREATED_DATE_COLUMN}", "last_load.*")
        .selectExpr(*target.columns, "merged_rows")
    )
