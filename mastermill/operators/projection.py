"""Helpers for selecting, renaming and populating columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mastermill.functions.sql import to_select_exprs, literal, quoted
from mastermill.functions.values import empty_to_null


def conform_to_schema(
    df: DataFrame,
    target_cols: Sequence[str],
    constants: Mapping[str, str] | None = None,
) -> DataFrame:
    """Project ``df`` onto ``target_cols`` with bulk load semantics.

    Columns in ``constants`` are set to their literal values. Other missing columns are added as
    null string columns, and empty strings are converted to null.
    """
    exprs = dict.fromkeys(target_cols, "CAST(NULL AS STRING)")
    for name, data_type in df.dtypes:
        if name in exprs:
            exprs[name] = (
                empty_to_null(quoted(name)) if data_type == "string" else quoted(name)
            )
    exprs.update({name: literal(value) for name, value in (constants or {}).items()})
    return df.selectExpr(*to_select_exprs(exprs))


def pack_columns(df: DataFrame, names: Iterable[str], output_col: str) -> DataFrame:
    """Replace the existing columns in ``names`` with one array, at the position of the first."""
    existing_cols = df.columns
    packed_cols = [name for name in names if name in existing_cols]
    exprs = [quoted(name) for name in existing_cols if name not in packed_cols]
    exprs.insert(
        existing_cols.index(packed_cols[0]),
        f"array({', '.join(map(quoted, packed_cols))}) AS {output_col}",
    )
    return df.selectExpr(*exprs)


def deduplicate_string_rows(df: DataFrame) -> DataFrame:
    """Deduplicate a wide DataFrame of string columns.

    Packing each row into a single array makes ``distinct`` more than twice as fast.
    """
    names = df.columns
    packed_df = df.selectExpr(
        f"array({', '.join(map(quoted, names))}) AS _row"
    ).distinct()
    return packed_df.selectExpr(
        *to_select_exprs({name: f"_row[{i}]" for i, name in enumerate(names)})
    )


def drop_columns_strict(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns, raising ``KeyError`` if any are missing so that schema drift is detected."""
    existing_cols, drop_cols = df.columns, set(names)
    if missing_cols := drop_cols.difference(existing_cols):
        raise KeyError(f"no such columns: {', '.join(sorted(missing_cols))}")
    return df.selectExpr(
        *(quoted(name) for name in existing_cols if name not in drop_cols)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
