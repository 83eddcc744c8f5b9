"""Flatten nested records while preserving parent-child relationships."""

from pyspark.sql import DataFrame

from mastermill.functions.lists import select_fields
from mastermill.functions.sql import to_select_exprs, struct_of
from mastermill.model.documents import MATERIAL_KEY
from mastermill.model.market import Market
from mastermill.model.staging import (
    CHAINS,
    CHARACTERISTICS,
    CLASSES,
    SALES_ORGS,
    SALES_TEXTS,
    ChildEntity,
)
from mastermill.operators.nested import explode_with_parents
from mastermill.plans.rules import is_accepted, child_records_expr

CLASS_LEVELS = {"class": "classifications", "char": "characteristics"}
SALES_LEVELS = {"entry": "sales", "chain": "distributionchains", "text": "salestexts"}


def explode_characteristics(documents: DataFrame) -> DataFrame:
    """Return one row per characteristic, with its parent classification and both array indexes."""
    return explode_with_parents(documents, CLASS_LEVELS).selectExpr(
        "doc_id",
        "class_index",
        "char_index",
        *MATERIAL_KEY,
        *to_select_exprs(
            _map_raw_columns(CLASSES, "class")
            | _map_raw_columns(CHARACTERISTICS, "char")
        ),
    )


def explode_sales_texts(documents: DataFrame) -> DataFrame:
    """Return one row per sales text, with its parent distribution chain and sales entry.

    A parent without children produces one row with null child columns.
    """
    return explode_with_parents(
        documents, SALES_LEVELS, keep_childless=True
    ).selectExpr(
        "doc_id",
        "entry_index AS sales_index",
        "chain_index",
        "text_index",
        *MATERIAL_KEY,
        *to_select_exprs(
            _map_raw_columns(SALES_ORGS, "entry") | _map_raw_columns(CHAINS, "chain")
        ),
        *to_select_exprs(_map_raw_columns(SALES_TEXTS, "text")),
        "text.linenumber AS linenumber",
    )


def characteristics_by_parent_expr(market: Market) -> str:
    """Build SQL for accepted characteristics of accepted classifications, with parent columns."""
    row = struct_of(
        _map_staged_columns(CLASSES, "parent")
        | _map_staged_columns(CHARACTERISTICS, "child")
    )
    children = (
        f"filter({select_fields('children', CHARACTERISTICS.columns)}, "
        f"child -> {is_accepted(CHARACTERISTICS, market, 'child')})"
    )
    return _flat_map_accepted_parents(
        CLASSES, CHARACTERISTICS, market, f"transform({children}, child -> {row})"
    )


def sales_rows_by_parent_expr(market: Market) -> str:
    """Build SQL for the accepted distribution chains of accepted sales entries.

    Each chain appears once per sales text, or once with null text columns if it has none.
    """
    row = struct_of(
        _map_staged_columns(SALES_ORGS, "parent")
        | _map_staged_columns(CHAINS, "chain")
        | _map_raw_columns(SALES_TEXTS, "note")
    )
    text_rows = f"transform(IF(size(notes) > 0, notes, array(NULL)), note -> {row})"
    chains = (
        f"zip_with({select_fields('children', CHAINS.columns)}, children.salestexts, "
        f"(chain, notes) -> IF({is_accepted(CHAINS, market, 'chain')}, {text_rows}, array()))"
    )
    return _flat_map_accepted_parents(SALES_ORGS, CHAINS, market, f"flatten({chains})")


def sales_areas_by_parent_expr() -> str:
    """Build SQL for each distribution chain's staging columns and its parent's ``salesorg``."""
    row = struct_of({"salesorg": "org"} | _map_staged_columns(CHAINS, "chain"))
    chains = f"transform({select_fields('children', CHAINS.columns)}, chain -> {row})"
    rows_per_entry = f"zip_with(sales.salesorg, sales.distributionchains, (org, children) -> {chains})"
    return f"coalesce(flatten({rows_per_entry}), array())"


def _flat_map_accepted_parents(
    parent_entity: ChildEntity,
    child_entity: ChildEntity,
    market: Market,
    rows_expr: str,
) -> str:
    """Build SQL that flat-maps ``rows_expr`` over the accepted parent records.

    ``rows_expr`` is an array expression that can reference ``parent`` and ``children``.
    """
    rows_per_parent = (
        f"zip_with({child_records_expr(parent_entity)}, {'.'.join(child_entity.path)}, "
        f"(parent, children) -> IF({is_accepted(parent_entity, market, 'parent')}, {rows_expr}, NULL))"
    )
    return f"coalesce(flatten(array_compact({rows_per_parent})), array())"


def _map_raw_columns(entity: ChildEntity, alias: str) -> dict[str, str]:
    """Map staging columns to the fields of a struct that still uses source field names."""
    return {column: f"{alias}.{field}" for column, field in entity.columns.items()}


def _map_staged_columns(entity: ChildEntity, alias: str) -> dict[str, str]:
    """Map staging columns to the fields of a struct that already uses staging column names."""
    return {column: f"{alias}.{column}" for column in entity.columns}
