"""Derive the current state of each material from the document archive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from mastermill.functions.predicates import all_of, is_filled
from mastermill.functions.sql import to_select_exprs, row_of
from mastermill.model.documents import DELIVERY_ORDER, MATERIAL_KEY
from mastermill.model.market import DEFAULT_MARKET, Market
from mastermill.model.staging import DESCRIPTIONS, GENERAL_COLUMNS
from mastermill.model.targets import CREATED_DATE_COLUMN, MATERIAL
from mastermill.operators.groups import get_latest_per_key
from mastermill.operators.projection import conform_to_schema
from mastermill.plans.offers import map_target_columns
from mastermill.plans.rules import (
    accepted_records_expr,
    has_accepted_records,
    in_scope,
    is_classified,
    child_records_expr,
)

_DELIVERY_AGGREGATES = {"first_sent_at": "min(sent_at)", "deliveries": "count(*)"}


def filter_valid_keys(documents: DataFrame) -> DataFrame:
    """Keep documents whose material number and source are neither null nor empty."""
    return documents.filter(all_of(map(is_filled, MATERIAL_KEY)))


def get_latest_per_material(
    documents: DataFrame, values: Mapping[str, str], **aggregates: str
) -> DataFrame:
    """Return each material's latest ``values``, with ``aggregates`` over all its documents."""
    return get_latest_per_key(
        filter_valid_keys(documents),
        MATERIAL_KEY,
        row_of(DELIVERY_ORDER),
        values,
        **aggregates,
    )


def get_latest_deliveries(documents: DataFrame) -> DataFrame:
    """Return each material's latest timestamp and id, with ``first_sent_at`` and ``deliveries``."""
    return get_latest_per_material(
        documents, {name: name for name in DELIVERY_ORDER}, **_DELIVERY_AGGREGATES
    )


def get_current_documents(
    documents: DataFrame, latest_df: DataFrame | None = None
) -> DataFrame:
    """Return each material's full latest document, with ``first_sent_at`` and ``deliveries``.

    If ``latest_df``, the materialized output of ``get_latest_deliveries``, is given, documents are
    selected with a join. With ``get_runtime_filter_settings`` applied, this filters out superseded
    documents before the shuffle.
    """
    fields = {name: name for name in documents.columns if name not in MATERIAL_KEY}
    if latest_df is None:
        return get_latest_per_material(documents, fields, **_DELIVERY_AGGREGATES)
    joined_df = _with_delivery_key(documents).join(
        _with_delivery_key(latest_df), "_delivery"
    )
    value_cols = {name: name for name in joined_df.columns if name != "_delivery"}
    # Deduplicate documents that were archived twice. The join has already co-located the copies.
    deduplicated_df = get_latest_per_key(
        joined_df, ["_delivery"], "_delivery", value_cols
    )
    return deduplicated_df.select("_delivery.*", *value_cols).select(
        *MATERIAL_KEY, *fields, *_DELIVERY_AGGREGATES
    )


def build_material_overview(
    snapshot_df: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Select the main fields from the output of ``get_current_documents``.

    Prefers a description in one of the market's languages and falls back to the first available.
    """
    description = f"coalesce(get({accepted_records_expr(DESCRIPTIONS, market)}, 0), get({child_records_expr(DESCRIPTIONS)}, 0))"
    return snapshot_df.selectExpr("*", f"{description} AS description").selectExpr(
        *MATERIAL_KEY,
        "doc_id",
        "sent_at",
        "materialid",
        "generaldata.materialtype",
        "generaldata.materialgroup",
        "generaldata.crossplantmaterialstatus",
        "generaldata.deleted",
        "description.*",
        "first_sent_at",
        "deliveries",
    )


def rebuilt_materials(
    documents: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Rebuild the material table from the archive alone.

    Each material comes from its latest document that passes the market's rules on its own. The
    sent dates of the earliest and latest such documents are used as the load dates.
    """
    staging_cols = list(MATERIAL.origins.values())
    values = {c: GENERAL_COLUMNS[c] for c in staging_cols if c in GENERAL_COLUMNS} | {
        "materialid": "materialid",
        "filename": "filename",
        "material_desc": f"get({accepted_records_expr(DESCRIPTIONS, market)}, 0).material_desc",
    }
    load_dates = {
        CREATED_DATE_COLUMN: "CAST(min(sent_at) AS DATE)",
        MATERIAL.updated: "CAST(max(sent_at) AS DATE)",
    }
    is_eligible = all_of(
        [
            in_scope(market),
            is_classified(market),
            has_accepted_records(DESCRIPTIONS, market),
        ]
    )
    staging_df = conform_to_schema(
        get_latest_per_material(documents.filter(is_eligible), values, **load_dates),
        [*staging_cols, *load_dates],
        {"countrycode": market.country},
    )
    identity_mapping = dict(zip(MATERIAL.columns, MATERIAL.columns))
    return staging_df.selectExpr(
        *to_select_exprs(identity_mapping | map_target_columns(MATERIAL))
    )


def _with_delivery_key(df: DataFrame) -> DataFrame:
    """Filter to valid keys and pack the material key, timestamp and id into a null-safe join key.

    Both join sides need the key filter: Spark only builds a runtime filter from a filtered scan.
    """
    key = (*MATERIAL_KEY, *DELIVERY_ORDER)
    return (
        filter_valid_keys(df).selectExpr(f"{row_of(key)} AS _delivery", "*").drop(*key)
    )
