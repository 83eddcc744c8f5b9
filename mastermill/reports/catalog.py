"""Reports on the product catalog, sales coverage, material texts and characteristics."""

from itertools import combinations

from pyspark.sql import DataFrame

from mastermill.functions.predicates import is_filled, is_flagged
from mastermill.functions.sql import (
    to_select_exprs,
    columns,
    literal,
    quoted,
    struct_of,
)
from mastermill.model.documents import MATERIAL_KEY
from mastermill.model.market import DEFAULT_MARKET, Market
from mastermill.model.staging import CHARACTERISTICS
from mastermill.model.targets import CHILD_KEY, MATERIAL, NULL_PLACEHOLDER
from mastermill.operators.joins import join_summary
from mastermill.plans.current import get_latest_per_material
from mastermill.plans.rules import child_records_expr

_SALES_AREA = ("sales_org", "sales_distributionchannel")
_TEXT_FIELDS = (
    "language",
    "content",
    "salesorg",
    "distributionchannel",
    "linenumber",
    "clsfic_name",
)


def build_product_catalog(
    materials: DataFrame, sales: DataFrame, units: DataFrame
) -> DataFrame:
    """List active materials by sales area and selling unit, with conversion factor and barcode.

    If the unit table has multiple rows for a unit, the latest is used.
    """
    sales_unit = f"nullif(sales_unitofmeasure, {literal(NULL_PLACEHOLDER)})"
    catalog_columns = (
        *MATERIAL.key,
        *_SALES_AREA,
        "selling_unit",
        "materialdescription",
    )
    catalog_entries = (
        _join_active_materials_to_sales(materials, sales, "sales_unitofmeasure")
        .selectExpr("*", f"coalesce({sales_unit}, baseunitofmeasure) AS selling_unit")
        .selectExpr(*catalog_columns)
        .distinct()
    )
    unit_sort_key = struct_of(
        {
            "age": "-unix_date(last_updated_date)",
            "no_factor": "conversionfactor IS NULL",
            "conversionfactor": "conversionfactor",
            "no_barcode": "internationalarticlenumber IS NULL",
            "barcode": "internationalarticlenumber",
        }
    )
    latest_units = (
        units.filter("alternateunitofmeasure IS NOT NULL")
        .groupBy(*CHILD_KEY, *columns(selling_unit="alternateunitofmeasure"))
        .agg(*columns(unit=f"min({unit_sort_key})"))
    )
    return join_summary(
        catalog_entries, latest_units, [*CHILD_KEY, "selling_unit"]
    ).selectExpr(
        *catalog_columns,
        "unit.conversionfactor",
        "unit.barcode",
        "unit IS NOT NULL AS unit_found",
    )


def compute_sales_coverage(materials: DataFrame, sales: DataFrame) -> DataFrame:
    """Count active materials per country by organisation, channel and business group.

    Includes subtotals. ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for
    organisation, 2 for channel and 1 for business group.
    """
    dimensions = (*_SALES_AREA, "businessgroup")
    grouping_sets = [
        ["countrycode", *subset]
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    return (
        _join_active_materials_to_sales(materials, sales)
        .groupingSets(grouping_sets, "countrycode", *dimensions)
        .agg(
            *columns(
                rolled_up="int(grouping_id())",
                material_count="count(DISTINCT materialnumber, source)",
            )
        )
        .selectExpr("countrycode", "rolled_up", *dimensions, "material_count")
    )


def extract_material_texts(documents: DataFrame) -> DataFrame:
    """Extract descriptions, sales texts and classification notes from the latest documents."""
    descriptions = _text_records_expr(
        "description", "materialdescriptions", content="note.description"
    )
    sales_texts = _text_records_expr(
        "sales_text",
        "chain.salestexts",
        content="note.text",
        salesorg="entry.salesorg",
        distributionchannel="chain.distributionchannel",
        linenumber="note.linenumber",
    )
    class_texts = _text_records_expr(
        "class_text", "class.longtexts", content="note.text", clsfic_name="class.name"
    )
    text_arrays = (
        descriptions,
        _flat_map_expr(
            "sales",
            "entry",
            _flat_map_expr("entry.distributionchains", "chain", sales_texts),
        ),
        _flat_map_expr("classifications", "class", class_texts),
    )
    return (
        get_latest_per_material(
            documents, {"texts": f"concat({', '.join(text_arrays)})"}
        )
        .selectExpr(*MATERIAL_KEY, "inline(texts)")
        .filter(is_filled("content"))
    )


def pivot_characteristics(
    documents: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Pivot the market's characteristics into columns, taking the first value per material.

    ``ambiguous_count`` is the number of characteristics with more than one distinct value.
    """
    value_exprs = {
        name.lower(): f"filter(held, c -> c.clsfic_char_name = {literal(name)} "
        f"AND {is_filled('c.clsfic_char_value')}).clsfic_char_value"
        for name in market.codes["char_name"]
    }
    ambiguous_count = " + ".join(
        f"int(size(array_distinct({quoted(name)})) > 1)" for name in value_exprs
    )
    return (
        get_latest_per_material(
            documents, {"held": child_records_expr(CHARACTERISTICS)}
        )
        .selectExpr(*MATERIAL_KEY, *to_select_exprs(value_exprs))
        .selectExpr(
            *MATERIAL_KEY,
            *to_select_exprs({name: f"get({quoted(name)}, 0)" for name in value_exprs}),
            f"{ambiguous_count} AS ambiguous_count",
        )
    )


def _join_active_materials_to_sales(
    materials: DataFrame, sales: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join non-deleted materials to distinct non-placeholder sales areas and ``extra_columns``."""
    sales_areas = sales.filter(f"sales_org != {literal(NULL_PLACEHOLDER)}")
    return materials.filter(f"NOT {is_flagged('deleted')}").join(
        sales_areas.selectExpr(*CHILD_KEY, *_SALES_AREA, *extra_columns).distinct(),
        list(CHILD_KEY),
    )


def _text_records_expr(kind: str, array_expr: str, **fields: str) -> str:
    """Map each ``note`` in an array to the common text schema, with nulls for missing fields."""
    defaults = dict.fromkeys(_TEXT_FIELDS, "CAST(NULL AS STRING)") | {
        "language": "note.language"
    }
    text_struct = struct_of({"kind": literal(kind)} | defaults | fields)
    return f"coalesce(transform({array_expr}, note -> {text_struct}), array())"


def _flat_map_expr(array_expr: str, lambda_var: str, lambda_body: str) -> str:
    return f"coalesce(flatten(transform({array_expr}, {lambda_var} -> {lambda_body})), array())"
