"""Key conflict checks, data profiling and upsert previews for staging tables."""

from pyspark.sql import DataFrame

from mastermill.functions.predicates import any_of
from mastermill.functions.sql import (
    to_select_exprs,
    columns,
    first_matching_label,
    literal,
)
from mastermill.functions.values import parse_date
from mastermill.model.staging import MANUAL_COLUMNS
from mastermill.model.targets import MATERIAL, UNIT, TargetTable
from mastermill.operators.joins import join_on_key
from mastermill.operators.projection import union_by_name
from mastermill.plans.offers import (
    KEY_HAS_NO_NULLS,
    validate_files,
    get_latest_candidates,
    deduplicate_per_file,
    build_upsert_candidates,
    string_array_expr,
    unpack_target_columns,
)
from mastermill.sources.scratch import keeping_only_its_result, materialize


@keeping_only_its_result
def key_conflicts(stage: DataFrame) -> DataFrame:
    """Find target keys with conflicting rows in the same file, and list the columns that differ.

    Each variant is compared with the key's minimum variant, which avoids collecting them all.
    """
    group_cols = ["target", "filename", "key"]
    variants = materialize(
        build_upsert_candidates(stage, [MATERIAL, UNIT])
        .filter(KEY_HAS_NO_NULLS)
        .groupBy(*group_cols, "values")
        .agg(*columns(copies="count(*)"))
    )
    conflicting_keys = (
        variants.groupBy(*group_cols)
        .agg(*columns(smallest="min(values)", rivals="count(*)"))
        .filter("rivals > 1")
    )
    column_names = f"IF(target = {literal(MATERIAL.name)}, {_value_names_expr(MATERIAL)}, {_value_names_expr(UNIT)})"
    return (
        join_on_key(variants, conflicting_keys, group_cols)
        .groupBy(*group_cols)
        .agg(
            *columns(
                variants="count(*)",
                staged_rows="sum(copies)",
                differing=f"bit_or({_diff_bitmask_expr('values', 'smallest')})",
            )
        )
        .selectExpr(
            "target",
            "filename",
            "key[0] AS materialnumber",
            "key[1] AS key_part",
            "key[2] AS countrycode",
            "variants",
            "staged_rows",
            f"{_decode_bitmask_expr(column_names, 'differing')} AS differing_columns",
        )
    )


def profile_date_formats(stage: DataFrame) -> DataFrame:
    """Return each distinct staged date string with its format, parsed date and frequency."""
    map_entries = ", ".join(f"{literal(column)}, {column}" for column in MATERIAL.dates)
    format_label = first_matching_label(
        {
            "missing": "raw_value IS NULL",
            "invalid": "parsed_date IS NULL",
            "compact": "length(raw_value) = 8",
            "iso_date": "length(raw_value) = 10",
        },
        otherwise="iso_timestamp",
    )
    return (
        stage.selectExpr(
            "filename", f"explode(map({map_entries})) AS (column_name, raw_value)"
        )
        .groupBy("column_name", "raw_value")
        .agg(
            *columns(
                parsed_date=parse_date("raw_value"),
                staged_rows="count(*)",
                file_count="count(DISTINCT filename)",
            )
        )
        .selectExpr(
            "column_name",
            "raw_value",
            f"{format_label} AS date_form",
            "* EXCEPT (column_name, raw_value)",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: null, empty and distinct counts, max length and top value.

    All columns are profiled in one pass, with partial aggregation of values before the shuffle.
    """
    column_names = df.columns
    frequencies = (
        df.selectExpr(f"posexplode(array({', '.join(column_names)})) AS (place, value)")
        .groupBy("place", "value")
        .agg(*columns(rows="count(*)"))
    )
    # Zero-count placeholders guarantee one output row per column, even for an empty table.
    placeholders = df.sparkSession.range(0, len(column_names), 1, 1).selectExpr(
        "int(id) AS place", "0L AS rows"
    )
    most_frequent = "min(struct(-rows AS rank, value)) FILTER (WHERE value IS NOT NULL)"
    return (
        union_by_name([frequencies, placeholders])
        .groupBy("place")
        .agg(
            *columns(
                column_name=f"array({', '.join(map(literal, column_names))})[place]",
                column_position="place + 1",
                null_count="sum(IF(value IS NULL, rows, 0))",
                empty_count="sum(IF(value = '', rows, 0))",
                distinct_count="count(value)",
                max_length="max(length(value))",
                top_value=f"({most_frequent}).value",
                top_count="max(IF(value IS NULL, 0, rows))",
            )
        )
        .drop("place")
    )


@keeping_only_its_result
def preview_material_upsert(stage: DataFrame, materials: DataFrame) -> DataFrame:
    """Dry-run the upsert of ``stage`` and report its effect on each candidate material."""
    candidates = materialize(
        deduplicate_per_file(build_upsert_candidates(stage, [MATERIAL]))
    )
    rejected_files = validate_files(candidates).filter("reason IS NOT NULL")
    existing_rows = materials.selectExpr(
        f"{string_array_expr(MATERIAL.key)} AS key",
        f"{string_array_expr(MATERIAL.values)} AS stored",
    )
    action = first_matching_label(
        {"insert": "stored IS NULL", "update": "changed != 0"}, "unchanged"
    )
    manual_indices = (MATERIAL.values.index(column) for column in MANUAL_COLUMNS)
    erases_manual = any_of(
        f"(stored[{n}] IS NOT NULL AND values[{n}] IS NULL)" for n in manual_indices
    )
    return (
        get_latest_candidates(candidates.join(rejected_files, "filename", "left_anti"))
        .join(existing_rows, "key", "left")
        .selectExpr("*", f"{_diff_bitmask_expr('values', 'stored')} AS changed")
        .selectExpr(
            *to_select_exprs(
                {
                    column: unpack_target_columns(MATERIAL)[column]
                    for column in MATERIAL.key
                }
            ),
            "filename",
            f"{action} AS action",
            f"nullif({_decode_bitmask_expr(_value_names_expr(MATERIAL), 'changed')}, '') AS changed_columns",
            f"{erases_manual} AS erases_manual",
        )
    )


def _value_names_expr(target: TargetTable) -> str:
    return string_array_expr(map(literal, target.values))


def _diff_bitmask_expr(left: str, right: str) -> str:
    """Build a bitmask of the positions at which two arrays of at most 64 elements differ."""
    bits = f"transform({left}, (value, n) -> IF(value <=> {right}[n], 0L, shiftleft(1L, n)))"
    return f"IF({right} IS NULL, 0L, aggregate({bits}, 0L, (mask, bit) -> mask | bit))"


def _decode_bitmask_expr(names: str, mask: str) -> str:
    return f"array_join(sort_array(filter({names}, (name, n) -> getbit({mask}, n) = 1)), ',')"
