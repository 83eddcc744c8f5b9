"""Build assortments for all markets at once, using code lists from a rule table."""

from pyspark.sql import DataFrame

from mastermill.functions.sql import columns, literal, struct_of
from mastermill.model.documents import MATERIAL_KEY
from mastermill.model.market import DEFAULT_MARKET, Market
from mastermill.model.staging import DESCRIPTIONS, ChildEntity
from mastermill.plans.current import get_latest_per_material
from mastermill.plans.rules import (
    LISTED_CODES,
    in_scope,
    is_complete,
    child_records_expr,
)


def build_assortments(
    documents: DataFrame, rules_df: DataFrame, scope_market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return the current materials and their accepted sales areas per country in ``rules_df``.

    Materials are joined to countries only on matching codes, so the cost of adding a market is
    proportional to its assortment size. All countries use the scope rules of ``scope_market``.
    """
    codes = (
        f"concat({', '.join(_record_codes_expr(entity) for entity in LISTED_CODES)})"
    )
    codes_df = get_latest_per_material(
        documents, {"codes": f"IF({in_scope(scope_market)}, {codes}, NULL)"}
    ).selectExpr(*MATERIAL_KEY, "inline(codes)")
    description = struct_of({"material_desc": "text", "material_language": "code"})
    assortment_df = (
        codes_df.join(rules_df.distinct(), ["list_name", "code"])
        .groupBy("countrycode", *MATERIAL_KEY)
        .agg(
            *columns(
                classified="bool_or(list_name = 'class_name') AND bool_or(list_name = 'char_name')",
                description=f"min_by({description}, place) FILTER (WHERE list_name = 'language')",
                orgs="collect_set(code) FILTER (WHERE list_name = 'sales_org')",
                channels="collect_set(code) FILTER (WHERE list_name = 'channel')",
            )
        )
        .filter("classified AND description IS NOT NULL")
    )
    return (
        assortment_df.selectExpr(
            "*", "explode_outer(IF(size(channels) > 0, orgs, NULL)) AS salesorg"
        )
        .selectExpr(
            "*",
            "explode_outer(IF(size(orgs) > 0, channels, NULL)) AS distributionchannel",
        )
        .selectExpr(
            "countrycode",
            *MATERIAL_KEY,
            "salesorg",
            "distributionchannel",
            "description.*",
        )
    )


def _record_codes_expr(entity: ChildEntity) -> str:
    """Build SQL for the list name, code, position and text of each complete ``entity`` record."""
    list_name, column = LISTED_CODES[entity]
    text = "record.material_desc" if entity is DESCRIPTIONS else "CAST(NULL AS STRING)"
    code_struct = struct_of(
        {
            "list_name": literal(list_name),
            "code": f"record.{column}",
            "place": "place",
            "text": text,
        }
    )
    complete_records = f"filter({child_records_expr(entity)}, record -> {is_complete(entity, 'record')})"
    return f"transform({complete_records}, (record, place) -> {code_struct})"
