"""Flatten document headers and child entities into tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from mastermill.functions.lists import select_fields
from mastermill.functions.predicates import is_filled
from mastermill.functions.sql import to_select_exprs, columns
from mastermill.functions.values import kilograms, parse_number
from mastermill.model.documents import DOCUMENT_KEY, POOL_KEY
from mastermill.model.market import DEFAULT_MARKET, Market
from mastermill.model.staging import (
    CHAINS,
    CHARACTERISTICS,
    CLASSES,
    GENERAL_COLUMNS,
    SALES_ORGS,
    UNITS,
)
from mastermill.operators.combinations import explode_combinations
from mastermill.operators.projection import deduplicate_string_rows
from mastermill.plans.lineage import characteristics_by_parent_expr
from mastermill.plans.rules import accepted_records_expr, in_scope, child_records_expr

_SCOPE_FIELDS = (
    "materialtype",
    "materialgroup",
    "crossplantmaterialstatus",
    "baseunitofmeasure",
    "producthierarchylevel5",
)


def flatten_general_data(documents: DataFrame) -> DataFrame:
    """Return the distinct headers of each file, flattened into the 52 general columns."""
    return deduplicate_string_rows(_select_headers(documents, GENERAL_COLUMNS))


def filter_in_scope(documents: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Return documents that pass their source system's scope rule, with the fields it checks."""
    return documents.filter(in_scope(market)).selectExpr(
        "doc_id", *DOCUMENT_KEY, *(GENERAL_COLUMNS[field] for field in _SCOPE_FIELDS)
    )


def build_classification_pairs(documents: DataFrame) -> DataFrame:
    """Cross join the distinct classifications and characteristics within each pool.

    If a pool has no characteristics, its classifications are paired with nulls.
    """
    return _build_distinct_pairs(
        documents,
        child_records_expr(CLASSES),
        child_records_expr(CHARACTERISTICS),
        keep_single=True,
    )


def get_classified_pools(
    documents: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return the pools with both an accepted classification and an accepted characteristic.

    ``same_parent`` is false for pools that qualify only when parent-child links are ignored.
    """
    return (
        documents.groupBy(*POOL_KEY)
        .agg(
            *columns(
                class_count=f"sum(size({accepted_records_expr(CLASSES, market)}))",
                char_count=f"sum(size({accepted_records_expr(CHARACTERISTICS, market)}))",
                same_parent=f"bool_or(size({characteristics_by_parent_expr(market)}) > 0)",
            )
        )
        .filter("class_count > 0 AND char_count > 0")
    )


def build_sales_areas(
    documents: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Cross join the distinct accepted sales entries and distribution chains within each pool."""
    sales_orgs = accepted_records_expr(SALES_ORGS, market)
    chains = accepted_records_expr(CHAINS, market)
    return _build_distinct_pairs(documents, sales_orgs, chains, keep_single=False)


def parse_units(documents: DataFrame) -> DataFrame:
    """Return one row per unit of measure, with parsed numeric fields and a parse failure count."""
    numeric_cols = {
        "conversion_factor": "conversionfactor",
        "unit_volume": "uom_volume",
        "gross_weight": "grossweight",
    }
    string_cols = (
        "alternateunitofmeasure",
        "eaninfo_internationalarticlenumber",
        "weightunit",
    )
    units = select_fields(
        "unitsofmeasure",
        {c: UNITS.columns[c] for c in (*string_cols, *numeric_cols.values())},
    )
    invalid_count = " + ".join(
        f"CAST({is_filled(f'unit.{raw_col}')} AND {parsed_col} IS NULL AS INT)"
        for parsed_col, raw_col in numeric_cols.items()
    )
    return (
        documents.selectExpr(
            "doc_id", "materialnumber", f"posexplode({units}) AS (unit_index, unit)"
        )
        .selectExpr(
            "*",
            *to_select_exprs(
                {
                    c: parse_number(f"unit.{raw_col}")
                    for c, raw_col in numeric_cols.items()
                }
            ),
        )
        .selectExpr(
            "doc_id",
            "unit_index",
            "materialnumber",
            "unit.alternateunitofmeasure",
            "unit.eaninfo_internationalarticlenumber AS barcode",
            *numeric_cols,
            f"{kilograms('gross_weight', 'unit.weightunit')} AS gross_weight_kg",
            f"{invalid_count} AS bad_values",
        )
    )


def _select_headers(
    documents: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    return documents.selectExpr(*POOL_KEY, *to_select_exprs(column_mapping))


def _build_distinct_pairs(
    documents: DataFrame, left_expr: str, right_expr: str, keep_single: bool
) -> DataFrame:
    """Cross join the distinct records of two array expressions within each pool.

    Records are deduplicated before the single shuffle by pool, and pairs are generated in ranges
    distributed across tasks. With ``keep_single``, unmatched left records are paired with nulls.
    """
    combined_records = (
        f"concat(transform({left_expr}, a -> struct(a, NULL AS b)), "
        f"transform({right_expr}, b -> struct(NULL AS a, b)))"
    )
    pools_df = (
        documents.selectExpr(*POOL_KEY, f"inline({combined_records})")
        .groupBy(*POOL_KEY)
        .agg(*columns(firsts="collect_set(a)", seconds="collect_set(b)"))
        .filter(f"size(firsts) > 0 AND ({keep_single} OR size(seconds) > 0)")
        .selectExpr(
            *POOL_KEY, "sort_array(firsts) AS firsts", "sort_array(seconds) AS seconds"
        )
    )
    return explode_combinations(pools_df, POOL_KEY, ["firsts", "seconds"])
