"""Schema-agnostic helpers for flattening structs and exploding arrays."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from mastermill.functions.sql import to_select_exprs, quoted, struct_of


def get_array_columns(df: DataFrame) -> list[str]:
    """Return the names of the array columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into columns with dotted names, leaving arrays intact."""

    def iter_leaf_paths(
        data_type: DataType, path: tuple[str, ...]
    ) -> Iterator[tuple[str, ...]]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaf_paths(field.dataType, (*path, field.name))
        else:
            yield path

    exprs = {
        ".".join(path): ".".join(map(quoted, path))
        for path in iter_leaf_paths(df.schema, ())
    }
    return df.selectExpr(*to_select_exprs(exprs))


def explode_path(
    df: DataFrame,
    path: Sequence[str],
    keep_cols: Sequence[str],
    keep_childless: bool = False,
) -> DataFrame:
    """Return one row per element at ``path``, as ``_entry``, along with ``keep_cols``.

    Explodes every array and traverses every struct on the path, dropping the intermediate levels.
    A null or empty array produces no row or, with ``keep_childless``, one with a null ``_entry``.
    """
    quoted_cols = [quoted(name) for name in keep_cols]
    explode = "explode_outer" if keep_childless else "explode"
    prefix = ""
    for name in path:
        df = df.selectExpr(*quoted_cols, f"{prefix}{quoted(name)} AS _entry")
        while isinstance(df.schema["_entry"].dataType, ArrayType):
            df = df.selectExpr(*quoted_cols, f"{explode}(_entry) AS _entry")
        prefix = "_entry."
    return df


def explode_with_parents(
    df: DataFrame, levels: Mapping[str, str], keep_childless: bool = False
) -> DataFrame:
    """Explode nested arrays, preserving parent-child relationships.

    ``levels`` maps each level's element alias to its array field in the parent level. Each level
    adds the columns ``<alias>`` and ``<alias>_index``. With ``keep_childless``, an element without
    children produces one row in which the deeper levels are null.
    """
    prefix = ""
    for alias, array_field in levels.items():
        explode = "posexplode_outer" if keep_childless and prefix else "posexplode"
        df = df.selectExpr(
            "*", f"{explode}({prefix}{array_field}) AS ({alias}_index, {alias})"
        )
        prefix = f"{alias}."
    return df


def explode_groups(
    df: DataFrame, array_col: str, group_by: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Group each row's ``array_col`` elements by ``group_by`` and return one row per group.

    Nulls compare equal. Each group is returned as ``members``, numbered by ``group_index``; a row
    without elements produces one row with both null. Elements are sorted and grouped within their
    own row, so no shuffle is needed.
    """
    key = struct_of({field: f"entry.{field}" for field in group_by})
    ranked = f"sort_array(transform({array_col}, (entry, place) -> struct({key} AS key, place)))"
    bounds = (
        "filter(sequence(0, size(ranked)), "
        "i -> get(ranked, i - 1).key IS DISTINCT FROM get(ranked, i).key)"
    )
    members = f"transform(sequence(start, bounds[n + 1] - 1), i -> {array_col}[ranked[i].place])"
    groups = f"transform(filter(bounds, start -> start < size(ranked)), (start, n) -> {members})"
    return (
        df.selectExpr(*keep_cols, array_col, f"{ranked} AS ranked")
        .selectExpr("*", f"{bounds} AS bounds")
        .selectExpr(*keep_cols, f"posexplode_outer({groups}) AS (group_index, members)")
    )
