"""Transformations of nested schemas."""

from collections import Counter
from collections.abc import Collection, Iterable, Iterator

from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a flat schema of string columns."""
    return StructType([StructField(name, StringType()) for name in names])


def iter_field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the dotted path of every field at any depth. Array elements add no path segment."""
    if isinstance(data_type, ArrayType):
        yield from iter_field_paths(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield prefix + field.name
            yield from iter_field_paths(field.dataType, f"{prefix}{field.name}.")


def lowercase_field_names(data_type: DataType) -> DataType:
    """Return the schema with all field names in lowercase."""
    if isinstance(data_type, ArrayType):
        return ArrayType(lowercase_field_names(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name.lower(), lowercase_field_names(f.dataType))
                for f in data_type
            ]
        )
    return data_type


def drop_fields(
    data_type: DataType, paths: Collection[str], prefix: str = ""
) -> DataType:
    """Return the schema without the fields at the given dotted ``paths``."""
    if isinstance(data_type, ArrayType):
        return ArrayType(drop_fields(data_type.elementType, paths, prefix))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    f.name, drop_fields(f.dataType, paths, f"{prefix}{f.name}.")
                )
                for f in data_type
                if prefix + f.name not in paths
            ]
        )
    return data_type


def select_leaf_fields(
    data_type: DataType, paths: Collection[str], prefix: str = ""
) -> DataType:
    """Prune the schema to the leaf fields at the lowercase ``paths``.

    All structs and arrays are retained, even if pruning leaves them empty.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(select_leaf_fields(data_type.elementType, paths, prefix))
    if not isinstance(data_type, StructType):
        return data_type
    pruned_schema = StructType()
    for field in data_type:
        path = prefix + field.name.lower()
        if path in paths or isinstance(field.dataType, ArrayType | StructType):
            pruned_schema.add(
                field.name, select_leaf_fields(field.dataType, paths, f"{path}.")
            )
    return pruned_schema


def disambiguate_field_names(
    data_type: DataType, reserved: Iterable[str] = ()
) -> DataType:
    """Append ``#2``, ``#3`` and so on to field names that collide when case is ignored.

    Spark cannot distinguish such names. ``reserved`` names count as already used at the top level.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    name_counts = Counter(name.lower() for name in reserved)
    renamed_schema = StructType()
    for field in data_type:
        name_counts[field.name.lower()] += 1
        occurrence = name_counts[field.name.lower()]
        name = field.name if occurrence == 1 else f"{field.name}#{occurrence}"
        renamed_schema.add(name, disambiguate_field_names(field.dataType))
    return renamed_schema
