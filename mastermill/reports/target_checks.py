"""Data quality checks for the three target tables."""

from pyspark.sql import DataFrame

from mastermill.functions.predicates import is_filled, is_flagged
from mastermill.functions.sql import (
    columns,
    compute_once,
    first_matching_label,
    literal,
)
from mastermill.functions.values import barcode_status, kilograms, positive_number
from mastermill.model.documents import MATERIAL_KEY
from mastermill.model.market import DEFAULT_MARKET, Market
from mastermill.model.staging import DESCRIPTIONS
from mastermill.model.targets import CHILD_KEY, UNIT
from mastermill.operators.projection import union_by_name
from mastermill.plans.current import get_latest_per_material
from mastermill.plans.rules import has_accepted_records, in_scope, is_classified


def find_stale_materials(
    materials: DataFrame, documents: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return the market's stale target materials, each with a reason.

    A material is stale if it has no source document or its latest one no longer qualifies.
    """
    stale_reason = first_matching_label(
        {
            "deleted": is_flagged("generaldata.deleted"),
            "out_of_scope": f"NOT {in_scope(market)}",
            "not_classified": f"NOT {is_classified(market)}",
            "no_description": f"NOT {has_accepted_records(DESCRIPTIONS, market)}",
        }
    )
    latest_status = get_latest_per_material(
        documents, {"fault": stale_reason, "last_sent_at": "sent_at"}
    )
    return (
        materials.filter(f"countrycode = {literal(market.country)}")
        .join(latest_status, list(MATERIAL_KEY), "left")
        .selectExpr(
            *MATERIAL_KEY,
            "IF(last_sent_at IS NULL, 'never_sent', fault) AS reason",
            "updateddate",
            "last_sent_at",
        )
        .filter("reason IS NOT NULL")
    )


def check_referential_integrity(
    materials: DataFrame, sales: DataFrame, units: DataFrame
) -> DataFrame:
    """Find material numbers that violate referential integrity across the three target tables.

    The tables are unioned and counted per key instead of being joined.
    """
    combined_rows = union_by_name(
        [
            materials.selectExpr(*CHILD_KEY, "true AS material"),
            sales.selectExpr(*CHILD_KEY, "true AS sale"),
            units.selectExpr(
                *CHILD_KEY, "alternateunitofmeasure IS NOT NULL AS named_unit"
            ),
        ]
    )
    violation = first_matching_label(
        {
            "orphan": "count(material) = 0",
            "shared_number": "count(material) > 1",
            "no_sales": "count(sale) = 0",
            "no_units": "count(named_unit) = 0",
            "only_null_units": "NOT bool_or(named_unit)",
        }
    )
    return (
        combined_rows.groupBy(*CHILD_KEY)
        .agg(
            *columns(
                material_rows="count(material)",
                sales_rows="count(sale)",
                unit_rows="count(named_unit)",
                problem=violation,
            )
        )
        .filter("problem IS NOT NULL")
    )


def build_barcode_report(units: DataFrame) -> DataFrame:
    """Report each barcode's validation status and its usage across materials."""
    return (
        units.selectExpr("internationalarticlenumber AS barcode", "materialnumber")
        .filter(is_filled("barcode"))
        .groupBy("barcode", "materialnumber")
        .agg(*columns(copies="count(*)"))
        .groupBy("barcode")
        .agg(
            *columns(
                status=barcode_status("barcode"),
                unit_rows="sum(copies)",
                material_count="count(materialnumber)",
                first_material="min(materialnumber)",
                reused="count(materialnumber) > 1",
            )
        )
    )


def find_implausible_weights(
    units: DataFrame, min_ratio: float = 0.75, max_ratio: float = 1.25
) -> DataFrame:
    """Find units whose ratio of stated to expected gross weight is outside the given bounds.

    The expected weight is the base unit's gross weight times the conversion factor.
    """
    base_kg = kilograms(
        positive_number("dimensions_weightgross"), "dimensions_weightunit"
    )
    weights = {
        "stated_kg": kilograms(positive_number("grossweight"), "uom_weightunit"),
        "expected_kg": f"{positive_number('conversionfactor')} * {base_kg}",
    }
    return (
        units.selectExpr(*UNIT.key, compute_once(weights))
        .selectExpr("*", "stated_kg / expected_kg AS ratio")
        .filter(f"round(ratio, 6) NOT BETWEEN {min_ratio}D AND {max_ratio}D")
    )
