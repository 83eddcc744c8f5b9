"""DataFrame upserts with the key semantics of a SQL unique constraint."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from mastermill.functions.predicates import all_not_null
from mastermill.functions.sql import row_of
from mastermill.operators.projection import union_by_name


def upsert(
    table: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    overwrite: Collection[str],
    only_if: str = "true",
) -> DataFrame:
    """Return ``table`` with ``changes`` upserted. Non-null keys must be unique in ``changes``.

    Matched rows have only their ``overwrite`` columns updated, even if the new value is null.
    ``only_if`` is the update condition and can reference the new values as ``incoming.<name>``.
    Unmatched changes are inserted. A key containing a null never matches.

    If ``changes`` is small, Spark broadcasts it and only the table's keys are shuffled.
    """
    target_cols = table.columns
    key_not_null = all_not_null(key)
    incoming_df = changes.selectExpr(*key, f"{row_of(overwrite)} AS incoming")
    joined_df = (
        table.filter(key_not_null)
        .join(incoming_df, list(key), "left")
        .selectExpr("*", f"incoming IS NOT NULL AND ({only_if}) AS _updated")
    )
    updated_df = joined_df.selectExpr(
        *(
            f"IF(_updated, incoming.{c}, {c}) AS {c}" if c in overwrite else c
            for c in target_cols
        )
    )
    inserted_df = changes.join(table.select(*key).distinct(), list(key), "left_anti")
    # Null-key rows bypass the join: they accumulate over time and would all land in one task.
    return union_by_name([updated_df, table.filter(f"NOT {key_not_null}"), inserted_df])
