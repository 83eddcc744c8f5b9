"""Denormalize the flat target tables into one nested document per material."""

from pyspark.sql import DataFrame

from mastermill.functions.sql import columns, literal, struct_of
from mastermill.model.targets import CHILD_KEY, MATERIAL, NULL_PLACEHOLDER


def build_target_documents(
    materials: DataFrame, sales: DataFrame, units: DataFrame
) -> DataFrame:
    """Return each material with sorted, deduplicated arrays of its sales areas and units.

    ``collect_set`` aggregates map-side, so duplicates are dropped before the shuffle and no task
    holds more data for a material than its final document contains.
    """
    placeholder = literal(NULL_PLACEHOLDER)
    channels = (
        f"sort_array(collect_set(nullif(sales_distributionchannel, {placeholder})))"
    )
    sales_areas = (
        sales.filter(f"sales_org != {placeholder}")
        .groupBy(*CHILD_KEY, "sales_org")
        .agg(*columns(channels=channels))
        .groupBy(*CHILD_KEY)
        .agg(
            *columns(
                sales_areas="sort_array(collect_list(struct(sales_org, channels)))"
            )
        )
    )
    unit_struct = struct_of(
        {"unit": "alternateunitofmeasure", "factor": "conversionfactor"}
    )
    units_by_material = (
        units.filter("alternateunitofmeasure IS NOT NULL")
        .groupBy(*CHILD_KEY)
        .agg(*columns(units=f"sort_array(collect_set({unit_struct}))"))
    )
    return (
        materials.join(sales_areas, list(CHILD_KEY), "left")
        .join(units_by_material, list(CHILD_KEY), "left")
        .selectExpr(
            *MATERIAL.key,
            "materialdescription",
            "coalesce(sales_areas, array()) AS sales_areas",
            "coalesce(units, array()) AS units",
        )
    )
