"""Explode a row's array columns into the Cartesian product of their elements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastermill.functions.values import checked_product
from mastermill.session import get_shuffle_partitions

ROWS_PER_CHUNK = 2_000


def count_combinations(array_cols: Sequence[str]) -> str:
    """Return SQL for the per-row fan-out of ``explode_combinations``; null on 64-bit overflow."""
    return checked_product([_count_choices(array_col) for array_col in array_cols])


def explode_combinations(
    df: DataFrame, keep_cols: Sequence[str], array_cols: Sequence[str]
) -> DataFrame:
    """Explode ``array_cols`` into their Cartesian product and flatten the structs into columns.

    An empty array is treated as a single all-null element. Combinations are indexed and
    repartitioned in chunks before exploding, so only the unexploded rows are shuffled and a row
    with billions of combinations is distributed across the cluster.
    """
    total_expr = f"coalesce({count_combinations(array_cols)}, raise_error('a row has too many combinations'))"
    chunks_df = (
        df.selectExpr(*keep_cols, *array_cols, f"{total_expr} AS _total")
        .selectExpr(
            "*", f"explode(sequence(0L, _total - 1, {ROWS_PER_CHUNK})) AS _first"
        )
        .repartition(
            get_shuffle_partitions(df.sparkSession), F.expr("_first"), *keep_cols
        )
    )
    sequence_expr = f"sequence(_first, least(_first + {ROWS_PER_CHUNK}, _total) - 1)"
    element_exprs, stride = [], "1L"
    for array_col in reversed(array_cols):
        index_expr = (
            f"CAST((_number DIV ({stride})) % {_count_choices(array_col)} AS INT)"
        )
        element_exprs.append(f"get({array_col}, {index_expr}) AS {array_col}")
        stride = f"{stride} * {_count_choices(array_col)}"
    return (
        chunks_df.selectExpr("*", f"explode({sequence_expr}) AS _number")
        .selectExpr(*keep_cols, *element_exprs)
        .selectExpr(*keep_cols, *(f"{array_col}.*" for array_col in array_cols))
    )


def _count_choices(array_col: str) -> str:
    return f"greatest(size({array_col}), 1)"
