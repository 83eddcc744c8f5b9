"""Build upsert candidates from staged files and determine which files to reject.

Each file is validated independently, so applying files sequentially is equivalent to applying
only the latest accepted file's row for each key. Any number of files can therefore be validated
and merged in one batch.

An *upsert candidate* is a row in a narrow schema common to all targets: ``filename``, ``target``,
the string arrays ``key`` and ``values``, and ``fault``, a validation error that rejects the file.
This lets all targets share each scan and shuffle.
"""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame

from mastermill.functions.filenames import file_sort_key
from mastermill.functions.predicates import any_of, all_not_null
from mastermill.functions.sql import (
    to_select_exprs,
    columns,
    first_matching_label,
    literal,
    struct_of,
)
from mastermill.functions.values import is_invalid_date, parse_date
from mastermill.model.targets import CREATED_DATE_COLUMN, NULL_PLACEHOLDER, TargetTable
from mastermill.operators.groups import get_latest_per_key

# Nulls sort first, so checking the first element of the sorted key is enough.
KEY_HAS_NO_NULLS = "(get(sort_array(key), 0) IS NOT NULL)"


def map_target_columns(
    target: TargetTable, staged: Callable[[str], str] = str
) -> dict[str, str]:
    """Map each staged column of ``target`` to SQL, using ``staged`` to resolve source columns."""
    column_exprs = {column: staged(origin) for column, origin in target.origins.items()}
    for column in target.dates:
        column_exprs[column] = parse_date(column_exprs[column])
    for column in target.placeholders:
        column_exprs[column] = (
            f"coalesce({column_exprs[column]}, {literal(NULL_PLACEHOLDER)})"
        )
    return column_exprs


def offer(target: TargetTable, staged: Callable[[str], str] = str) -> str:
    """Build a staged row's upsert candidate for ``target`` as a struct without the filename."""
    column_exprs = map_target_columns(target, staged)
    key_exprs = [column_exprs[column] for column in target.key]
    error_conditions = {
        f"null_{target.name}_key": f"{target.key_required} AND NOT {all_not_null(key_exprs)}",
        "invalid_date": any_of(
            is_invalid_date(staged(target.origins[c])) for c in target.dates
        ),
    }
    return struct_of(
        {
            "target": literal(target.name),
            "key": string_array_expr(key_exprs),
            "values": string_array_expr(
                column_exprs[column] for column in target.values
            ),
            "fault": first_matching_label(error_conditions),
        }
    )


def string_array_expr(values: Iterable[str]) -> str:
    """Build a string array of ``values``. Dates use one format, so equality is preserved."""
    return f"CAST(array({', '.join(f'string({value})' for value in values)}) AS ARRAY<STRING>)"


def build_upsert_candidates(
    stage: DataFrame, targets: Iterable[TargetTable]
) -> DataFrame:
    """Return one upsert candidate per staging row and target, including duplicates."""
    return stage.selectExpr(
        "filename", f"inline(array({', '.join(map(offer, targets))}))"
    )


def deduplicate_per_file(candidates: DataFrame, **aggregates: str) -> DataFrame:
    """Keep one candidate per file and key, flagging conflicting values in ``fault``."""
    conflict = (
        "IF(min(values) != max(values), concat('conflicting_', target, '_rows'), NULL)"
    )
    return (
        _disambiguate_null_keys(candidates)
        .groupBy("filename", "target", "key")
        .agg(
            *columns(
                values="min(values)",
                fault=f"coalesce(min(fault), {conflict})",
                **aggregates,
            )
        )
    )


def validate_files(candidates: DataFrame) -> DataFrame:
    """Return the rejection ``reason`` for each ``filename``, or null if the file is valid.

    Expects the output of ``deduplicate_per_file``. A file is rejected if it has a null in a
    required key, an invalid date string, or conflicting rows for the same key.
    """
    return candidates.groupBy("filename").agg(*columns(reason="min(fault)"))


def get_latest_candidates(candidates: DataFrame) -> DataFrame:
    """Return the candidate from the latest file for each key.

    Candidates with a null in the key never overwrite a row, so only exact duplicates within a
    file are removed.
    """
    sortable_df = _disambiguate_null_keys(candidates).selectExpr(
        "*", f"{file_sort_key('filename')} AS file_order"
    )
    output_exprs = {"filename": "filename", "values": "values"}
    return get_latest_per_key(
        sortable_df, ["target", "key"], "file_order", output_exprs
    )


def build_changes(candidates: DataFrame, load_date: date) -> DataFrame:
    """Return the latest candidates with ``first_load`` and ``last_load`` set to ``load_date``."""
    date_expr = f"DATE '{load_date.isoformat()}'"
    return get_latest_candidates(candidates).selectExpr(
        "*", f"{date_expr} AS last_load", f"{date_expr} AS first_load"
    )


def unpack_target_columns(target: TargetTable) -> dict[str, str]:
    """Map each staged column of ``target`` to an expression extracting it from a candidate."""
    fields = {column: f"key[{index}]" for index, column in enumerate(target.key)}
    fields |= {column: f"values[{index}]" for index, column in enumerate(target.values)}
    fields |= {column: f"date({fields[column]})" for column in target.dates}
    return {column: fields.get(column, column) for column in target.origins}


def target_rows(changes: DataFrame, target: TargetTable) -> DataFrame:
    """Return the changes for ``target`` in its full schema, ready to insert."""
    fields = unpack_target_columns(target) | dict.fromkeys(
        target.unstaged, literal(NULL_PLACEHOLDER)
    )
    fields |= {CREATED_DATE_COLUMN: "first_load", target.updated: "last_load"}
    return changes.filter(f"target = {literal(target.name)}").selectExpr(
        *to_select_exprs({column: fields[column] for column in target.columns})
    )


def resolve_conflicts(candidates: DataFrame) -> DataFrame:
    """Keep the smallest candidate per file and key, comparing values in order with nulls last.

    ``contested`` flags keys that had conflicting values in the file.
    """
    nulls_last = "transform(values, value -> struct(value IS NULL, value))"
    return candidates.groupBy("filename", "target", "key").agg(
        *columns(
            values=f"min_by(values, {nulls_last})",
            contested="min(values) != max(values)",
        )
    )


def _disambiguate_null_keys(candidates: DataFrame) -> DataFrame:
    """Extend keys containing nulls so they match only exact duplicates from the same file."""
    key_expr = f"IF({KEY_HAS_NO_NULLS}, key, concat(key, values, array(filename)))"
    return candidates.selectExpr("* EXCEPT (key)", f"{key_expr} AS key")
