"""Data quality checks for the raw landing files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mastermill.functions.filenames import (
    VERSION_DIGITS,
    file_version,
    is_json_file,
    version_time,
)
from mastermill.functions.json_text import extract_key_paths
from mastermill.functions.lists import array_length
from mastermill.functions.predicates import one_of
from mastermill.functions.sql import (
    to_select_exprs,
    columns,
    compute_once,
    literal,
    struct_of,
)
from mastermill.functions.times import epoch_micros, seconds_between
from mastermill.model.documents import DOCUMENT, DOCUMENT_KEY, ENVELOPE_KEY
from mastermill.model.staging import CHARACTERISTICS, DESCRIPTIONS, SALES_TEXTS
from mastermill.operators.groups import with_group_total
from mastermill.operators.ordering import RangePartitionedGroups
from mastermill.operators.schemas import iter_field_paths
from mastermill.plans.rules import child_records_expr
from mastermill.sources.envelopes import extract_envelope_arrays, filter_readable_files
from mastermill.sources.scratch import keeping_only_its_result, materialize

# Key paths required by the load. Each array must be listed before its nested keys.
REQUIRED_PATHS = (
    "materialId",
    "materialNumber",
    "source",
    "classifications",
    "classifications.characteristics",
    "sales",
    "sales.distributionChains",
    "sales.distributionChains.salesTexts",
    "materialDescriptions",
    "unitsOfMeasure",
)


def find_missing_paths(
    files: DataFrame, required_paths: Sequence[str] = REQUIRED_PATHS
) -> DataFrame:
    """Report absent required keys (``missing``) and null parents (``null_parent``) per document.

    The declared schema reads an absent key as null, so each nesting level is reparsed as maps.
    """
    map_array_schema = literal("ARRAY<MAP<STRING, STRING>>")
    envelope = (
        f"from_json(body, '{ENVELOPE_KEY} ARRAY<MAP<STRING, STRING>>').{ENVELOPE_KEY}"
    )
    documents = filter_readable_files(files).selectExpr(
        "filename", f"posexplode({envelope}) AS (doc_index, document)"
    )
    arrays_by_path = {"": "array(document)"}
    findings = []
    for path in required_paths:
        parent, _, key = path.rpartition(".")
        has_key = f"coalesce(map_contains_key(holder, {literal(key)}), false)"
        # Use the last value of a duplicate key, as the loader does.
        matches = f"filter(map_entries(holder), entry -> entry.key = {literal(key)})"
        value = f"try_element_at({matches}, -1).value"
        error_conditions = {"missing": f"NOT {has_key}"}
        if any(other.startswith(f"{path}.") for other in required_paths):
            error_conditions["null_parent"] = f"{has_key} AND {value} IS NULL"
            arrays_by_path[path] = f"level_{len(arrays_by_path)}"
            entries = f"transform({arrays_by_path[parent]}, holder -> from_json({value}, {map_array_schema}))"
            documents = documents.selectExpr(
                "*",
                compute_once(
                    {arrays_by_path[path]: f"flatten(array_compact({entries}))"}
                ),
            )
        for problem, condition in error_conditions.items():
            count = (
                f"bigint(size(filter({arrays_by_path[parent]}, holder -> {condition})))"
            )
            finding = {
                "path": literal(path),
                "problem": literal(problem),
                "occurrences": count,
            }
            findings.append(struct_of(finding))
    findings_df = documents.selectExpr(
        "filename", "doc_index", f"inline(array({', '.join(findings)}))"
    )
    return findings_df.filter("occurrences > 0")


def profile_key_paths(files: DataFrame) -> DataFrame:
    """Report each key path in the readable files, its frequency and whether it is in the schema.

    Paths are deduplicated within each file's row, so only partial aggregates are shuffled.
    Versions are compared as numbers because ``min`` over strings would force a sort-based
    aggregation of every path occurrence instead of a hash aggregation.
    """
    paths_df = extract_envelope_arrays(filter_readable_files(files)).selectExpr(
        compute_once(
            {
                "version": f"bigint({file_version('filename')})",
                "held": f"transform(array_compact(documents), doc -> {extract_key_paths('doc')})",
            }
        )
    )
    paths_by_category = (
        "map('file', array_distinct(flatten(held.paths)), "
        "'document', flatten(held.paths), 'null', flatten(held.nulls))"
    )
    return materialize(
        paths_df.selectExpr(
            "version", f"explode({paths_by_category}) AS (holder, paths)"
        )
        .selectExpr("version", "holder", "explode(paths) AS path")
        .groupBy("path")
        .agg(
            *columns(
                declared=one_of("path", iter_field_paths(DOCUMENT)),
                file_count="count_if(holder = 'file')",
                documents="count_if(holder = 'document')",
                null_documents="count_if(holder = 'null')",
                first_version=f"lpad(string(min(version)), {VERSION_DIGITS}, '0')",
            )
        )
    )


@keeping_only_its_result
def delivery_audit(files: DataFrame) -> DataFrame:
    """Report each JSON file's delay, whether it arrived out of order and which file it duplicates.

    File contents are read once and compared by SHA-256 digest, so they are never shuffled.
    """
    file_metadata = materialize(
        files.filter(is_json_file("filename")).selectExpr(
            "filename",
            "arrived_at",
            f"{version_time('filename')} AS version_at",
            "unhex(sha2(body, 256)) AS digest",
            "bigint(octet_length(body)) AS body_bytes",
        )
    )
    # Sort by version, then arrival time, both descending. Any preceding file that arrived earlier
    # must then have a strictly greater version.
    sort_keys = (
        "version_at IS NULL",
        f"-{epoch_micros('version_at')}",
        f"-{epoch_micros('arrived_at')}",
        "filename",
    )
    earliest_arrivals = RangePartitionedGroups.of(
        file_metadata, [], sort_keys
    ).with_running("earliest", "min", "arrived_at")
    originals = with_group_total(
        file_metadata,
        ["digest"],
        "min",
        "struct(arrived_at, filename)",
        "original",
        salt_by=["filename"],
    )
    return earliest_arrivals.rows.join(
        originals.select("filename", "original"), "filename"
    ).selectExpr(
        "filename",
        "version_at",
        f"{seconds_between('version_at', 'arrived_at')} AS delay_seconds",
        "version_at IS NOT NULL AND earliest < arrived_at AS overtaken",
        "nullif(original.filename, filename) AS copy_of",
        "body_bytes",
    )


def build_document_index(documents: DataFrame) -> DataFrame:
    """Return one row per landed document with its source file, main fields and array sizes."""
    array_columns = {
        "classification_count": "classifications",
        "sales_count": "sales",
        "description_count": "materialdescriptions",
        "unit_count": "unitsofmeasure",
    }
    return documents.selectExpr(
        "filename",
        "doc_index",
        f"{file_version('filename')} AS file_version",
        *(f"{field} AS {field}" for field in (*DOCUMENT_KEY, "name")),
        "generaldata.materialtype AS materialtype",
        "generaldata.deleted AS deleted",
        *to_select_exprs(
            {alias: array_length(column) for alias, column in array_columns.items()}
        ),
    )


def compute_control_totals(documents: DataFrame) -> DataFrame:
    """Compute per-file totals over the innermost arrays to detect data loss during conversion."""
    texts = child_records_expr(SALES_TEXTS)
    descriptions = f"{child_records_expr(DESCRIPTIONS)}.material_desc"
    text_length = f"length(array_join({texts}.sales_text, ''))"
    return documents.groupBy("filename").agg(
        *columns(
            documents="count(*)",
            characteristics=f"sum(size({child_records_expr(CHARACTERISTICS)}))",
            sales_texts=f"sum(size({texts}))",
            sales_text_length=f"sum({text_length})",
            empty_descriptions=f"sum(size(filter({descriptions}, text -> text = '')))",
            null_descriptions=f"sum(size(filter({descriptions}, text -> text IS NULL)))",
        )
    )
