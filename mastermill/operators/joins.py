"""Null-safe equi-joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mastermill.functions.sql import to_select_exprs, quoted, row_of


def join_on_key(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Perform a null-safe, many-to-many join on ``key``.

    The key columns appear once, at the start of the result. Other columns present on both sides
    get the ``suffixes``. The key is compared as a single struct, in which nulls are equal, so even
    outer joins run as ordinary hash or sort-merge joins.
    """
    left_cols, right_cols = (
        [c for c in df.columns if c not in key] for df in (left, right)
    )
    common_cols = {name.lower() for name in left_cols} & {
        name.lower() for name in right_cols
    }

    def with_join_key(df: DataFrame, value_cols: list[str], suffix: str) -> DataFrame:
        renamed = {
            c + suffix if c.lower() in common_cols else c: quoted(c) for c in value_cols
        }
        return df.selectExpr(
            f"{row_of(map(quoted, key))} AS _key", *to_select_exprs(renamed)
        )

    joined_df = with_join_key(left, left_cols, suffixes[0]).join(
        with_join_key(right, right_cols, suffixes[1]), "_key", how
    )
    return joined_df.selectExpr("_key.*", "* EXCEPT (_key)")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the data but that Spark underestimates.

    Spark estimates one row per exploded array, so it might otherwise broadcast millions of rows.
    """
    return df.hint("merge")


def join_summary(df: DataFrame, summary_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left join the per-key aggregates in ``summary_df`` onto ``df``.

    A plain join would reuse the aggregation's shuffle, which prevents adaptive query execution
    from splitting skewed keys in ``df``. Joining on a struct forces a new shuffle on both sides.
    """
    return join_on_key(df, summary_df, key, "left")
