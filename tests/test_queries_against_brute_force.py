"""Compare the file and load queries with a file-by-file, row-by-row reference implementation."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from mastermill.model.documents import DOCUMENT
from mastermill.model.staging import MANUAL_COLUMNS, STAGE_COLUMNS
from mastermill.model.targets import MATERIAL, TARGETS, UNIT
from mastermill.operators.schemas import iter_field_paths
from mastermill.queries import audits, targets
from tests import brute_force as slow
from tests.helpers import assert_same_rows, run_query, read_parquet_rows

LOAD_DATE = date(2025, 1, 15)


@pytest.fixture
def files(data_dir):
    return read_parquet_rows(data_dir, "landing_files")


@pytest.fixture
def stage(data_dir):
    return read_parquet_rows(data_dir, "material_stage")


@pytest.fixture
def tables(data_dir):
    return {target: read_parquet_rows(data_dir, target.table) for target in TARGETS}


def test_upsert_preview_matches_reference(spark, data_dir, stage, tables):
    existing_by_key = slow.group_rows(
        read_parquet_rows(data_dir, MATERIAL.table), MATERIAL.key
    )
    slow.load_staged({MATERIAL: tables[MATERIAL]}, stage, LOAD_DATE)
    expected = []
    for key, (new,) in slow.group_rows(tables[MATERIAL], MATERIAL.key).items():
        (old,) = existing_by_key.get(key, [{}])
        changed = {c for c in old if old[c] != new[c]} - {"filename", "updateddate"}
        if new["updateddate"] == LOAD_DATE:
            expected.append(
                dict(
                    zip(MATERIAL.key, key),
                    filename=new["filename"],
                    action=(
                        "insert" if not old else "update" if changed else "unchanged"
                    ),
                    changed_columns=",".join(sorted(changed)) or None,
                    erases_manual=any(
                        c in changed and new[c] is None for c in MANUAL_COLUMNS
                    ),
                )
            )
    assert_same_rows(run_query(audits.upsert_preview, spark, data_dir), expected)


def test_key_conflicts_match_reference(spark, data_dir, stage):
    expected = []
    for target in (MATERIAL, UNIT):
        source_rows = [slow.offer(row, target) for row in stage]
        for key, rows in slow.group_rows(
            source_rows, ("filename", *target.key)
        ).items():
            differing_columns = sorted(
                c for c in rows[0] if len({row[c] for row in rows}) > 1
            )
            if differing_columns and None not in key:
                expected.append(
                    dict(
                        zip(
                            ("filename", "materialnumber", "key_part", "countrycode"),
                            key,
                        ),
                        target=target.name,
                        variants=len(slow.distinct(rows)),
                        staged_rows=len(rows),
                        differing_columns=",".join(differing_columns),
                    )
                )
    assert_same_rows(run_query(audits.stage_key_conflicts, spark, data_dir), expected)


def test_backfill_matches_reference(spark, data_dir):
    archive = sorted(
        read_parquet_rows(data_dir, "material_docs"),
        key=lambda d: (d["sent_at"], d["doc_id"]),
    )
    expected = []
    source_rows_by_day = defaultdict(list)
    for document in archive:
        classifications = slow.flatten_children([document], "classifications")
        general_data = slow.extract_general_data([document])
        descriptions = slow.extract_english_descriptions([document])
        classified = slow.extract_classes(
            classifications
        ) and slow.extract_characteristics(classifications)
        if document["materialnumber"] and general_data and descriptions and classified:
            values = (
                document | general_data[0] | descriptions[0] | {"countrycode": "IN"}
            )
            staged_row = {
                column: values.get(column) or None for column in STAGE_COLUMNS
            }
            source_rows_by_day[document["sent_at"].date()].append(
                slow.offer(staged_row, MATERIAL)
            )
    for day, rows in source_rows_by_day.items():
        slow.upsert(expected, rows, MATERIAL, day)
    assert_same_rows(
        run_query(targets.backfill_material_target, spark, data_dir), expected
    )


def test_required_path_check_matches_reference(spark, data_dir, files):
    top_level_keys = "materialId materialNumber source classifications sales materialDescriptions unitsOfMeasure"
    parent_paths = ("classifications", "sales", "sales.distributionChains")
    violations = Counter()
    for file in files:
        for index, document in enumerate(slow.parse_raw_documents(file) or []):
            sales = slow.flatten_children([document], "sales")
            records_by_path = dict.fromkeys(
                top_level_keys.split(), [document or {}]
            ) | {
                "classifications.characteristics": slow.flatten_children(
                    [document], "classifications"
                ),
                "sales.distributionChains": sales,
                "sales.distributionChains.salesTexts": slow.flatten_children(
                    sales, "distributionChains"
                ),
            }
            for path, records in records_by_path.items():
                key = path.rpartition(".")[2]
                for record in records:
                    if key not in record:
                        violations[file["filename"], index, path, "missing"] += 1
                    elif record[key] is None and path in parent_paths:
                        violations[file["filename"], index, path, "null_parent"] += 1
    columns = ("filename", "doc_index", "path", "problem")
    expected = [
        dict(zip(columns, violation), occurrences=count)
        for violation, count in violations.items()
    ]
    assert_same_rows(run_query(audits.check_required_paths, spark, data_dir), expected)


def test_path_profile_matches_reference(spark, data_dir, files):
    occurrences_by_path = defaultdict(list)
    for file in files:
        for index, document in enumerate(slow.parse_raw_documents(file) or []):
            stack = [((), document)]
            while stack:
                path, value = stack.pop()
                if isinstance(value, list):
                    stack += [(path, element) for element in value]
                for key, child in value.items() if isinstance(value, dict) else ():
                    occurrences_by_path[".".join((*path, key))].append(
                        (file["filename"], index, child)
                    )
                    stack.append(((*path, key), child))
    expected = [
        {
            "path": path,
            "declared": path in set(iter_field_paths(DOCUMENT)),
            "file_count": len({name for name, _, _ in occurrences}),
            "documents": len({(name, index) for name, index, _ in occurrences}),
            "null_documents": len(
                {(name, index) for name, index, value in occurrences if value is None}
            ),
            "first_version": min(
                filter(None, (slow.version(n) for n, _, _ in occurrences)), default=None
            ),
        }
        for path, occurrences in occurrences_by_path.items()
    ]
    assert_same_rows(run_query(audits.document_path_census, spark, data_dir), expected)
