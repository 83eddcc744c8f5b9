"""Expressions over nested arrays that treat a null array as empty."""

from collections.abc import Mapping, Sequence


def array_length(array: str) -> str:
    """Return the number of elements, or 0 for a null array."""
    return f"coalesce(array_size({array}), 0)"


def select_fields(array: str, fields: Mapping[str, str]) -> str:
    """Project each array element to the string fields given as ``{alias: field path}``.

    Zipping field arrays, unlike a lambda over whole elements, lets Spark prune the other nested
    columns when reading Parquet. A null element becomes a struct of nulls.
    """
    field_arrays = ", ".join(f"{array}.{path}" for path in fields.values())
    schema = ", ".join(f"{name}: STRING" for name in fields)
    return f"coalesce(CAST(arrays_zip({field_arrays}) AS ARRAY<STRUCT<{schema}>>), array())"


def flatten_entries(path: Sequence[str], fields: Mapping[str, str]) -> str:
    """Flatten the nested arrays along ``path`` in order, projecting with ``select_fields``."""
    array, *subpath = path
    if not subpath:
        return select_fields(array, fields)
    child = f"list{len(subpath)}"
    nested = flatten_entries([child, *subpath[1:]], fields)
    return f"coalesce(flatten(transform({array}.{subpath[0]}, {child} -> {nested})), array())"


def deduplicate_by_field(array: str, field: str) -> str:
    """Keep the first element per non-null, non-empty string ``field``. ``array`` is a column."""
    return (
        f"transform(array_remove(array_compact(array_distinct({array}.{field})), ''), "
        f"code -> element_at({array}, CAST(array_position({array}.{field}, code) AS INT)))"
    )
