"""Change history of materials across consecutive deliveries.

Deliveries can be heavily skewed towards one material, so each material's history is
range-partitioned across tasks.
"""

from pyspark.sql import DataFrame

from mastermill.functions.lists import select_fields
from mastermill.functions.sql import columns, literal, struct_of
from mastermill.model.documents import DELIVERY_ORDER, MATERIAL_KEY
from mastermill.model.staging import DESCRIPTIONS, GENERAL_COLUMNS
from mastermill.operators.ordering import RangePartitionedGroups
from mastermill.plans.current import filter_valid_keys
from mastermill.plans.lineage import sales_areas_by_parent_expr
from mastermill.plans.rules import child_records_expr

TRACKED_COLUMNS = (
    "materialgroup",
    "crossplantmaterialstatus",
    "deleted",
    "lifecyclephase",
    "brandname",
)


def build_validity_periods(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each material's tracked columns.

    Consecutive documents with identical tracked values are merged into one validity period.
    """
    state = struct_of({column: GENERAL_COLUMNS[column] for column in TRACKED_COLUMNS})
    ends_period = "CAST(next IS NOT NULL AND next.state != this.state AS BIGINT)"
    deliveries = _with_next_delivery(documents, state).with_running(
        "ended", "sum", ends_period
    )
    period_cols = columns(period_no=f"1 + ended - {ends_period}", state="this.state")
    return (
        deliveries.rows.groupBy(*MATERIAL_KEY, *period_cols)
        .agg(
            *columns(
                valid_from="min(this.sent_at)",
                valid_to=f"max(IF({ends_period} = 1, next.sent_at, NULL))",
                deliveries="count(*)",
            )
        )
        .selectExpr(
            *MATERIAL_KEY,
            "period_no",
            "valid_from",
            "valid_to",
            "state.*",
            "deliveries",
        )
    )


def build_change_feed(documents: DataFrame) -> DataFrame:
    """Return the units, sales areas and descriptions added or removed since the prior document."""
    units = select_fields(
        "unitsofmeasure",
        {"unit": "alternateunitofmeasure", "factor": "conversionfactor"},
    )
    entries = (
        _change_entries_expr("unit", units, "unit", "factor"),
        _change_entries_expr(
            "sales_area",
            sales_areas_by_parent_expr(),
            "salesorg",
            "distributionchannel",
        ),
        _change_entries_expr(
            "description",
            child_records_expr(DESCRIPTIONS),
            "material_language",
            "material_desc",
        ),
    )
    differences = (
        "map('added', array_except(next.state, this.state), "
        "'removed', array_except(this.state, next.state))"
    )
    deliveries = _with_next_delivery(documents, f"concat({', '.join(entries)})")
    return (
        deliveries.rows.filter("next.state != this.state")
        .selectExpr(
            "next.doc_id AS doc_id",
            "this.doc_id AS previous_doc_id",
            *MATERIAL_KEY,
            f"explode({differences}) AS (change_type, changed)",
        )
        .selectExpr("* EXCEPT (change_type, changed)", "inline(changed)", "change_type")
    )


def _with_next_delivery(documents: DataFrame, state: str) -> RangePartitionedGroups:
    """Pair each delivery (``this``) with the following one for the same material (``next``).

    Both structs include their delivery's ``state``.
    """
    delivery_struct = struct_of(
        {"sent_at": "sent_at", "doc_id": "doc_id", "state": state}
    )
    deliveries = filter_valid_keys(documents).selectExpr(
        *MATERIAL_KEY, *DELIVERY_ORDER, f"{delivery_struct} AS this"
    )
    return RangePartitionedGroups.of(
        deliveries, MATERIAL_KEY, DELIVERY_ORDER
    ).with_next("next", "this")


def _change_entries_expr(branch: str, items: str, key: str, value: str) -> str:
    entry = {
        "branch": literal(branch),
        "entry_key": f"item.{key}",
        "entry_value": f"item.{value}",
    }
    return f"transform({items}, item -> {struct_of(entry)})"
