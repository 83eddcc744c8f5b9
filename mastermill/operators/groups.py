"""Per-key aggregations that are robust to data skew."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame

from mastermill.functions.sql import columns, row_of, struct_of
from mastermill.session import get_shuffle_partitions


def get_latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: str,
    values: Mapping[str, str],
    **aggregates: str,
) -> DataFrame:
    """Return ``values`` from each key's latest row by ``order_by``, plus any ``aggregates``.

    The selected values always come from a single row. Map-side partial aggregation leaves one row
    per key in each task, so a hot key costs no more to shuffle than any other.
    """
    latest_expr = f"max_by({struct_of(values)}, {order_by})"
    return (
        rows.groupBy(*key)
        .agg(*columns(_last=latest_expr, **aggregates))
        .selectExpr(*key, "_last.*", *aggregates)
    )


def with_group_total(
    rows: DataFrame,
    key: Sequence[str],
    agg_func: Literal["min", "max", "sum"],
    value_expr: str,
    output_col: str,
    salt_by: Sequence[str],
) -> DataFrame:
    """Add the per-key ``agg_func(value_expr)`` as ``output_col``, like a window aggregate.

    A window sends all rows of a key to one task. To avoid that skew, the key is salted using the
    ``salt_by`` columns, which should vary within a key, and the window runs over only one partial
    aggregate per salt.
    """
    salt_expr = f"pmod(xxhash64({', '.join(salt_by)}), {4 * get_shuffle_partitions(rows.sparkSession)})"
    salted_df = rows.selectExpr(
        "*", f"{row_of(key)} AS _group", f"{salt_expr} AS _salt"
    )
    totals_df = (
        salted_df.groupBy("_group", "_salt")
        .agg(*columns(_part=f"{agg_func}({value_expr})"))
        .selectExpr(
            "_group",
            "_salt",
            f"{agg_func}(_part) OVER (PARTITION BY _group) AS {output_col}",
        )
    )
    return salted_df.join(totals_df, ["_group", "_salt"]).drop("_group", "_salt")
