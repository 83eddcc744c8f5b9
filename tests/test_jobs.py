"""Tests for the data that batch jobs persist in addition to the rows they return."""

import csv
import gzip
import json
from datetime import date, datetime

import pytest

from mastermill.jobs import landing, maintenance, publishing, stage_load
from mastermill.jobs.target_tables import read_target
from mastermill.model.targets import MATERIAL, SALES_ORG, UNIT
from mastermill.queries.workspace import create_store_with_targets
from mastermill.sources.envelopes import extract_documents, read_json_lines
from mastermill.sources.tables import SCHEMAS, read_table
from tests import brute_force as slow
from tests.helpers import (
    assert_same_rows,
    create_df,
    collect_dicts,
    read_parquet_rows,
    collect_sorted_tuples,
)

LOAD_DATE = date(2025, 3, 3)


@pytest.fixture
def table(spark, odd_dir):
    return lambda name: read_table(spark, odd_dir, name)


def get_unreadable_filenames(odd_dir):
    files = read_parquet_rows(odd_dir, "landing_files")
    unreadable = (
        file["filename"] for file in files if slow.parse_raw_documents(file) is None
    )
    return sorted((name,) for name in unreadable if name.endswith(".json"))


@pytest.mark.parametrize("job", [landing.land_documents])
def test_quarantines_unreadable_files(store, table, odd_dir, job):
    job(store, table("landing_files"))
    assert collect_sorted_tuples(
        store.read(landing.UNREADABLE_FILES), "filename"
    ) == get_unreadable_filenames(odd_dir)


def test_json_lines_conversion_preserves_all_fields(spark, store, table):
    landing.convert_to_json_lines(store, table("landing_files"))
    lines_df = read_json_lines(spark, *store.snapshot().folders(landing.DOCUMENT_LINES))
    expected = collect_dicts(
        extract_documents(table("landing_files")).drop("doc_index")
    )
    assert_same_rows(lines_df, [row | {"unreadable_line": None} for row in expected])


def test_stage_load_stores_rejected_rows_and_is_idempotent(store, table, odd_dir):
    staged_rows = read_parquet_rows(odd_dir, "material_stage")
    rejected_files = slow.load_staged({MATERIAL: []}, staged_rows, LOAD_DATE)
    first, second = (
        stage_load.load_stage(store, table("material_stage"), LOAD_DATE, [MATERIAL])
        for _ in "12"
    )
    rejected_df = first.read(stage_load.REJECTED_ROWS).drop("reason")
    assert_same_rows(
        rejected_df, [row for row in staged_rows if row["filename"] in rejected_files]
    )
    assert_same_rows(
        read_target(second, MATERIAL), collect_dicts(read_target(first, MATERIAL))
    )


def test_last_wins_upsert_quarantines_superseded_and_null_key_rows(spark, store):
    base_row = {"filename": "a.json", "materialnumber": "1", "countrycode": "IN"}
    units = [("BAG", "9"), ("BAG", "10"), ("BAG", "10"), ("BAG", None), (None, "1")]
    rows = [
        base_row | {"alternateunitofmeasure": u, "conversionfactor": f}
        for u, f in units
    ]
    stage_df = create_df(spark, rows, SCHEMAS["material_stage"])
    snapshot = stage_load.load_stage_last_wins(store, stage_df, LOAD_DATE, UNIT)
    assert collect_sorted_tuples(read_target(snapshot, UNIT), "conversionfactor") == [
        ("10",)
    ]
    assert collect_sorted_tuples(
        snapshot.read("unit_set_aside"), "conversionfactor", "reason"
    ) == [
        (None, "lost_conflict"),
        ("1", "null_key"),
        ("9", "lost_conflict"),
    ]


def test_pruning_archives_removed_rows_and_is_idempotent(spark, table, odd_dir):
    store = create_store_with_targets(spark, odd_dir)
    counts = {
        maintenance.prune_sales_areas(store, table("material_docs")).count()
        for _ in "12"
    }
    pruned_df = store.read(maintenance.PRUNED_SALES_ROWS)
    assert len(counts) == 1 and not pruned_df.isEmpty()
    combined_df = store.read(SALES_ORG.table).unionByName(pruned_df)
    assert_same_rows(combined_df, read_parquet_rows(odd_dir, SALES_ORG.table))


def test_unit_compaction_preserves_target_schema(spark, odd_dir):
    store = create_store_with_targets(spark, odd_dir)
    merged_df = maintenance.compact_units(store)
    assert store.read(UNIT.table).schema == UNIT.schema
    assert_same_rows(
        store.read(UNIT.table), collect_dicts(merged_df.drop("merged_rows"))
    )


def test_rebuild_leaves_other_countries_unchanged(spark, table, odd_dir):
    rebuilt_df = maintenance.rebuild_materials(
        create_store_with_targets(spark, odd_dir), table("material_docs")
    )
    other_country_rows = [
        row
        for row in read_parquet_rows(odd_dir, MATERIAL.table)
        if row["countrycode"] != "IN"
    ]
    assert_same_rows(rebuilt_df.filter("year(created_date) = 2023"), other_country_rows)


@pytest.fixture(params=["roomy filter", "full filter", "no filter"])
def any_filter(request, monkeypatch):
    """Simulate growing material counts with a default, saturated or disabled Bloom filter."""
    if request.param == "full filter":
        monkeypatch.setattr("mastermill.session.MAX_FILTER_BITS", 64)
    if request.param == "no filter":
        monkeypatch.setattr(publishing, "MAX_FILTER_KEYS", 0)


def test_snapshot_contains_all_fields_of_each_latest_document(store, table, any_filter):
    documents_df = table("material_docs")
    expected = {}
    for row in sorted(
        collect_dicts(documents_df), key=lambda row: (row["sent_at"], row["doc_id"])
    ):
        key = (row["materialnumber"], row["source"])
        if all(key):
            previous = expected.get(
                key, {"first_sent_at": row["sent_at"], "deliveries": 0}
            )
            expected[key] = previous | row | {"deliveries": previous["deliveries"] + 1}
    assert_same_rows(
        publishing.publish_current_documents(store, documents_df), expected.values()
    )


def test_snapshot_has_one_row_per_material_despite_nulls_and_duplicates(
    spark, store, any_filter
):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 2)
    schema = "doc_id BIGINT, sent_at TIMESTAMP_NTZ, materialnumber STRING, source STRING, n INT"
    rows = [
        (1, late, "twice", "08", 1),
        (1, late, "twice", "08", 1),
        (1, late, "twice", "8", 2),
        (1, early, "shared id", "08", 3),
        (0, late, "shared id", "08", None),
        (None, late, "no id", "08", 4),
        (2, early, "no id", "08", 5),
        (3, None, "no time", "08", 6),
        (None, None, "no time", "08", 7),
        (5, None, "one time", "08", 8),
        (4, early, "one time", "08", 9),
        (None, None, "neither", "08", 10),
        (1, late, None, "08", 11),
        (6, late, "", "08", 12),
        (7, late, "twice", None, 13),
        (8, late, "twice", "", 14),
    ]
    assert collect_sorted_tuples(
        publishing.publish_current_documents(store, create_df(spark, rows, schema))
    ) == [
        ("neither", "08", None, None, 10, None, 1),
        ("no id", "08", None, late, 4, early, 2),
        ("no time", "08", 3, None, 6, None, 2),
        ("one time", "08", 4, early, 9, early, 2),
        ("shared id", "08", 0, late, None, early, 2),
        ("twice", "08", 1, late, 1, late, 2),
        ("twice", "8", 1, late, 2, late, 1),
    ]
    assert (
        collect_sorted_tuples(
            publishing.publish_current_documents(store, create_df(spark, [], schema))
        )
        == []
    )


def test_reloading_one_market_leaves_other_markets_unchanged(store, table):
    documents_df = table("material_docs")
    rules_df = table("market_rules")
    initial_rows = collect_dicts(
        publishing.publish_assortments(store, documents_df, rules_df)
    )
    folders = store.snapshot().folders(publishing.ASSORTMENTS)

    non_language_rules_df = rules_df.filter("list_name != 'language'")
    reloaded_df = publishing.publish_assortments(
        store, documents_df, non_language_rules_df, countries=["IN"]
    )

    assert_same_rows(
        reloaded_df, [row for row in initial_rows if row["countrycode"] != "IN"]
    )
    assert set(store.snapshot().folders(publishing.ASSORTMENTS)) < set(folders)


def test_table_compaction_rewrites_all_rows_into_one_folder(spark, store):
    with store.commit("fill") as commit:
        for _ in range(3):
            commit.append("log", spark.range(2))
    assert (
        collect_sorted_tuples(maintenance.compact_table(store, "log"))
        == [(0,)] * 3 + [(1,)] * 3
    )
    assert len(store.snapshot().folders("log")) == 1
