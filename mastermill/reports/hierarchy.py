"""Reports on the six-level product hierarchy derived from the material table."""

from pyspark.sql import DataFrame

from mastermill.functions.predicates import is_filled, is_flagged
from mastermill.functions.sql import columns, struct_of
from mastermill.functions.values import empty_to_null
from mastermill.model.documents import HIERARCHY_LEVELS


def build_hierarchy_rollup(materials: DataFrame) -> DataFrame:
    """Count materials, deleted materials and brands at every node of each country's hierarchy.

    Rows are pre-aggregated by leaf and brand before being expanded into the seven grouping sets.
    """
    levels = {f"level{n}": f"producthierarchylevel{n}" for n in HIERARCHY_LEVELS}
    group_cols = ["countrycode", *levels]
    counts = {
        "material_count": "sum(materials)",
        "deleted_count": "sum(deleted)",
        "brand_count": "count(DISTINCT brandcode)",
    }
    return (
        materials.groupBy("countrycode", "brandcode", *columns(**levels))
        .agg(
            *columns(materials="count(*)", deleted=f"count_if({is_flagged('deleted')})")
        )
        .groupingSets(
            [group_cols[: depth + 1] for depth in range(len(group_cols))], *group_cols
        )
        .agg(*columns(depth=f"{len(levels)} - bit_count(grouping_id())", **counts))
        .selectExpr("countrycode", "depth", *levels, *counts)
    )


def find_hierarchy_conflicts(materials: DataFrame) -> DataFrame:
    """Return each hierarchy code with its most frequent parent and text.

    A code is flagged as conflicting if it has more than one distinct parent or text.
    """
    nodes = ", ".join(
        struct_of(
            {
                "depth": str(n),
                "code": f"producthierarchylevel{n}",
                "parent": (
                    f"producthierarchylevel{n - 1}" if n > 1 else "CAST(NULL AS STRING)"
                ),
                "text": f"producthierarchylevel{n}text",
            }
        )
        for n in HIERARCHY_LEVELS
    )
    attributes = (
        f"map('parent', {empty_to_null('parent')}, 'text', {empty_to_null('text')})"
    )

    def most_frequent_expr(role: str) -> str:
        condition = f"role = '{role}' AND value IS NOT NULL"
        return f"(min(struct(-votes AS rank, value)) FILTER (WHERE {condition})).value"

    return (
        materials.selectExpr(f"inline(array({nodes}))")
        .filter(is_filled("code"))
        .selectExpr("depth", "code", f"explode({attributes}) AS (role, value)")
        .groupBy("depth", "code", "role", "value")
        .agg(*columns(votes="count(*)"))
        .groupBy("depth", "code")
        .agg(
            *columns(
                parent_code=most_frequent_expr("parent"),
                code_text=most_frequent_expr("text"),
                material_count="sum(votes) FILTER (WHERE role = 'text')",
                parent_count="count(value) FILTER (WHERE role = 'parent')",
                text_count="count(value) FILTER (WHERE role = 'text')",
            )
        )
        .selectExpr("*", "parent_count > 1 OR text_count > 1 AS conflicting")
    )
