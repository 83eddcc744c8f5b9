"""Reports on the effects of market rules: exclusions, spurious rows and row fan-out."""

from pyspark.sql import DataFrame

from mastermill.functions.lists import array_length
from mastermill.functions.predicates import all_of
from mastermill.functions.sql import columns, first_matching_label, literal, struct_of
from mastermill.functions.values import ascii_upper, checked_product
from mastermill.model.documents import MATERIAL_KEY, POOL_KEY
from mastermill.model.market import DEFAULT_MARKET, Market
from mastermill.model.staging import (
    CHAINS,
    CHARACTERISTICS,
    CLASSES,
    DESCRIPTIONS,
    SALES_ORGS,
)
from mastermill.plans.current import get_latest_per_material
from mastermill.plans.lineage import sales_areas_by_parent_expr
from mastermill.plans.rules import (
    LISTED_CODES,
    accepted_records_expr,
    has_accepted_records,
    in_scope,
    is_accepted,
    child_records_expr,
    scope_failure_reason_expr,
)


def get_exclusion_reasons(
    documents: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Return the first rule that excludes each material's latest document, or ``included``."""
    required_branches = {
        "classification": CLASSES,
        "characteristic": CHARACTERISTICS,
        "description": DESCRIPTIONS,
    }
    missing_branch_reason = first_matching_label(
        {
            reason: f"NOT {has_accepted_records(branch, market)}"
            for reason, branch in required_branches.items()
        },
        otherwise="included",
    )
    reason = f"coalesce({scope_failure_reason_expr(market)}, {missing_branch_reason})"
    return get_latest_per_material(documents, {"doc_id": "doc_id", "reason": reason})


def forecast_fanout(documents: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Compute each pool's staging row count from record counts alone; null on overflow."""
    totals = {
        branch: f"sum(size({accepted_records_expr(branch, market)}))"
        for branch in LISTED_CODES
    }
    factors = (
        "scope_docs",
        "class_count",
        "char_count",
        "greatest(sales_pairs, 1)",
        "english_count",
        "greatest(unit_count, 1)",
    )
    return (
        documents.groupBy(*POOL_KEY)
        .agg(
            *columns(
                scope_docs=f"count_if({in_scope(market)})",
                class_count=totals[CLASSES],
                char_count=totals[CHARACTERISTICS],
                sales_pairs=f"{totals[SALES_ORGS]} * {totals[CHAINS]}",
                english_count=totals[DESCRIPTIONS],
                unit_count=f"sum({array_length('unitsofmeasure.alternateunitofmeasure')})",
            )
        )
        .selectExpr("*", f"{checked_product(factors)} AS staged_rows")
    )


def find_spurious_sales_pairs(
    documents: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Find sales areas that staging produces but the source document does not contain.

    They result from pairing a distribution chain with another entry's sales organisation.
    """
    is_accepted_area = all_of(
        is_accepted(branch, market, "area") for branch in (SALES_ORGS, CHAINS)
    )
    actual_areas = (
        f"array_distinct(transform(filter({sales_areas_by_parent_expr()}, area -> {is_accepted_area}), "
        "area -> array(area.salesorg, area.distributionchannel)))"
    )
    array_exprs = {
        "orgs": f"array_distinct({accepted_records_expr(SALES_ORGS, market)}.salesorg)",
        "channels": f"array_distinct({accepted_records_expr(CHAINS, market)}.distributionchannel)",
        "true_areas": actual_areas,
    }
    return (
        get_latest_per_material(documents, array_exprs)
        .selectExpr("*", "explode(orgs) AS salesorg")
        .selectExpr("*", "explode(channels) AS distributionchannel")
        .filter("NOT array_contains(true_areas, array(salesorg, distributionchannel))")
        .selectExpr(
            *MATERIAL_KEY,
            "salesorg",
            "distributionchannel",
            "bigint(size(true_areas)) AS true_pairs",
        )
    )


def find_unlisted_codes(documents: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the delivered codes missing from the code lists of each country in ``rules``.

    A ``near_miss`` differs from a listed code only in leading or trailing spaces or ASCII case.
    Codes are aggregated first, so that only distinct codes are joined to each country's lists.
    """
    code_list_structs = ", ".join(
        struct_of(
            {
                "list_name": literal(name),
                "codes": f"{child_records_expr(branch)}.{column}",
            }
        )
        for branch, (name, column) in LISTED_CODES.items()
    )
    code_counts = (
        documents.selectExpr(f"inline(array({code_list_structs}))")
        .selectExpr("list_name", "explode(array_distinct(codes)) AS code")
        .filter("code != ''")
        .groupBy("list_name", "code")
        .agg(*columns(documents="count(*)"))
    )
    list_names = ", ".join(literal(name) for name, _ in LISTED_CODES.values())
    normalized_code = ascii_upper("trim(code)")
    market_lists = (
        rules.select("countrycode")
        .distinct()
        .selectExpr("countrycode", f"explode(array({list_names})) AS list_name")
    )
    code_variants = rules.groupBy(
        "countrycode", "list_name", *columns(simplified=normalized_code)
    ).agg(*columns(spellings="collect_set(code)"))
    return (
        code_counts.selectExpr("*", f"{normalized_code} AS simplified")
        .join(market_lists, "list_name")
        .join(code_variants, ["countrycode", "list_name", "simplified"], "left")
        .filter("spellings IS NULL OR NOT array_contains(spellings, code)")
        .selectExpr(
            "countrycode",
            "list_name",
            "code",
            "documents",
            "spellings IS NOT NULL AS near_miss",
        )
    )
