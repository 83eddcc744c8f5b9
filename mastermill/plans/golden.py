"""Build one golden record for each group of materials that represent the same product."""

from pyspark.sql import DataFrame

from mastermill.functions.sql import columns, literal, row_of
from mastermill.functions.values import empty_to_null
from mastermill.model.documents import DELIVERY_ORDER, MATERIAL_KEY
from mastermill.model.staging import GENERAL_COLUMNS
from mastermill.plans.current import get_latest_per_material

GROUP_COLUMNS = ("group_number", "group_source", "group_size")

_GENERAL_ATTRIBUTES = (
    "materialgroup",
    "crossplantmaterialstatus",
    "lifecyclephase",
    "brandname",
    "packagingcode",
)
MERGED_ATTRIBUTES = {
    "material_desc": "get(filter(materialdescriptions, d -> d.language = 'EN'), 0).description",
    **{column: GENERAL_COLUMNS[column] for column in _GENERAL_ATTRIBUTES},
}


def build_golden_records(documents: DataFrame, members_df: DataFrame) -> DataFrame:
    """Merge the current documents of each identity group in ``members_df`` into a golden record.

    Each attribute takes its latest non-empty value, so a record may combine several members.
    ``conflicting_columns`` lists the attributes on which members disagree. Only min/max aggregates
    are used, so groups of any size are partially aggregated before the shuffle.
    """
    values = {name: empty_to_null(expr) for name, expr in MERGED_ATTRIBUTES.items()}
    latest_df = get_latest_per_material(
        documents, values | {"delivery": row_of(DELIVERY_ORDER)}
    )
    survivorship_exprs = {
        name: f"max_by({name}, delivery) FILTER (WHERE {name} IS NOT NULL)"
        for name in values
    }
    conflict_exprs = (
        f"IF(min({name}) != max({name}), {literal(name)}, NULL)"
        for name in sorted(values)
    )
    return (
        latest_df.join(members_df, list(MATERIAL_KEY))
        .groupBy(*GROUP_COLUMNS)
        .agg(
            *columns(
                lead_doc_id="max(delivery).doc_id",
                **survivorship_exprs,
                conflicting_columns=empty_to_null(
                    f"concat_ws(',', {', '.join(conflict_exprs)})"
                ),
            )
        )
    )
