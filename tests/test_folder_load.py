"""Tests for the folder load job using small hand-written input files."""

from datetime import date

import pytest

from mastermill.jobs.folder_load import LEDGER, QUARANTINE, load_folder, read_load_log
from mastermill.jobs.recovery_drill import crash_before_publishing
from mastermill.jobs.target_tables import read_target
from mastermill.model.market import DEFAULT_MARKET, Market
from mastermill.model.targets import MATERIAL, SALES_ORG, TARGETS, UNIT
from mastermill.reports.load_log import summarize_runs
from mastermill.sources.store import TableStore
from tests.helpers import (
    make_material_with_description,
    write_landing_file,
    make_material,
    collect_sorted_tuples,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a store snapshot after loading a folder with a file for each load rule."""
    folder, store_dir = (tmp_path_factory.mktemp(name) for name in ("landing", "store"))
    conflicting_units = [
        {"alternateUnitOfMeasure": "BAG", "conversionFactor": f} for f in "56"
    ]
    general_data = {"materialType": "FERT", "materialRecordCreateDate": "20240229"}
    write_landing_file(
        folder, "a_20240201000000.json", make_material_with_description("1", "newest")
    )
    write_landing_file(
        folder, "b_20240101000000.json", make_material_with_description("1", "older")
    )
    write_landing_file(
        folder, "z unversioned.json", make_material_with_description("1", "oldest")
    )
    write_landing_file(
        folder, "bare.json", make_material("2", sales=None, unitsOfMeasure=[])
    )
    write_landing_file(
        folder,
        "respelled.json",
        make_material("3", generalData=general_data),
        make_material(
            "3",
            generalData=general_data
            | {"materialRecordCreateDate": "2024-02-29T10:00:00Z"},
        ),
    )
    write_landing_file(folder, "out of scope.json", make_material("4", source="8"))
    write_landing_file(
        folder,
        "two names.json",
        make_material("5"),
        make_material_with_description("6", "one"),
        make_material_with_description("6", "other"),
    )
    write_landing_file(
        folder, "two factors.json", make_material("7", unitsOfMeasure=conflicting_units)
    )
    write_landing_file(folder, "no number.json", make_material(""))
    write_landing_file(
        folder,
        "no day.json",
        make_material(
            "8", generalData=general_data | {"materialRecordCreateDate": "0"}
        ),
    )
    write_landing_file(folder, "upload.json.tmp", make_material("9"))
    (folder / "empty.json").touch()
    load_folder(spark, str(folder), str(store_dir), MONDAY)
    return TableStore(spark, str(store_dir)).snapshot()


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "landing")


def test_loads_only_fully_valid_files_in_version_order(loaded):
    columns = ("materialnumber", "materialdescription", "materialrecordcreatedate")
    assert collect_sorted_tuples(read_target(loaded, MATERIAL), *columns) == [
        ("1", "newest", None),
        ("2", "Seed 2", None),
        ("3", "Seed 3", date(2024, 2, 29)),
    ]


def test_quarantines_failed_files_with_reason(loaded):
    assert collect_sorted_tuples(
        loaded.read(QUARANTINE), "filename", "reason", "body != ''"
    ) == [
        ("empty.json", "empty_file", False),
        ("no day.json", "invalid_date", True),
        ("no number.json", "null_material_key", True),
        ("two factors.json", "conflicting_unit_rows", True),
        ("two names.json", "conflicting_material_rows", True),
    ]


def test_duplicate_document_fans_out_in_staging_but_not_in_targets(loaded):
    ledger_df = loaded.read(LEDGER).filter("filename = 'respelled.json'")
    counts = collect_sorted_tuples(
        ledger_df, "staged_rows", "material_rows", "sales_rows", "unit_rows"
    )
    assert counts == [(2**7, 1, 1, 1)]


def test_material_without_sales_or_units_gets_placeholder_rows(loaded):
    sales_df, units_df = (
        read_target(loaded, t).filter("materialnumber = '2'") for t in (SALES_ORG, UNIT)
    )
    assert collect_sorted_tuples(
        sales_df, "sales_org", "division", "salestexts_text"
    ) == [("NULL",) * 3]
    assert collect_sorted_tuples(units_df, "alternateunitofmeasure") == [(None,)]


def test_later_run_updates_row_and_preserves_created_date(spark, store, folder):
    write_landing_file(
        folder,
        "a_20240201000000.json",
        make_material_with_description("1", "first run"),
    )
    load_folder(spark, folder, store.root, MONDAY)
    write_landing_file(
        folder,
        "a_20240101000000.json",
        make_material_with_description("1", "second run"),
    )
    outcomes_df = load_folder(spark, folder, store.root, TUESDAY)

    assert collect_sorted_tuples(outcomes_df, "filename") == [
        ("a_20240101000000.json",)
    ]
    materials_df = read_target(store.snapshot(), MATERIAL)
    assert collect_sorted_tuples(
        materials_df, "materialdescription", "created_date", "updateddate"
    ) == [("second run", MONDAY, TUESDAY)]
    runs_df = summarize_runs(read_load_log(store))
    assert collect_sorted_tuples(runs_df, "run_id", "finished", "busy_micros > 0") == [
        (1, 1, True),
        (2, 1, True),
    ]


def test_repaired_file_is_reprocessed_only_on_request(spark, store, folder):
    write_landing_file(folder, "good.json", make_material("1"))
    write_landing_file(folder, "bad.json", make_material(None))
    load_folder(spark, folder, store.root, MONDAY)
    write_landing_file(folder, "bad.json", make_material("2"))

    assert load_folder(spark, folder, store.root, TUESDAY).isEmpty()
    assert store.snapshot().version == 1
    retried_df = load_folder(spark, folder, store.root, TUESDAY, redo="failed")
    assert collect_sorted_tuples(retried_df, "filename", "status") == [
        ("bad.json", "loaded")
    ]


def test_second_market_loads_same_files_into_same_store(spark, store, folder):
    write_landing_file(folder, "a.json", make_material("1"))
    for country in ("IN", "LK"):
        load_folder(
            spark, folder, store.root, MONDAY, Market(country, DEFAULT_MARKET.codes)
        )
    assert collect_sorted_tuples(
        read_target(store.snapshot(), MATERIAL), "countrycode"
    ) == [("IN",), ("LK",)]


def test_crash_leaves_written_tables_unpublished(spark, store, folder, tmp_path):
    write_landing_file(folder, "a.json", make_material("1"))
    assert crash_before_publishing(spark, folder, store.root, MONDAY)
    assert list(tmp_path.glob(f"store/data/{UNIT.table}/**/*.parquet"))
    assert read_target(store.snapshot(), UNIT).isEmpty()


def test_loads_thousands_of_duplicates_in_one_file_without_fan_out(
    spark, store, folder
):
    write_landing_file(folder, "flood.json", *[make_material("1")] * 3000)
    outcomes_df = load_folder(spark, folder, store.root, MONDAY)
    assert collect_sorted_tuples(
        outcomes_df, "status", "staged_rows", "sales_rows"
    ) == [("loaded", None, 1)]


def test_rejects_thousands_of_conflicting_documents_without_fan_out(
    spark, store, folder
):
    conflicting_documents = [
        make_material_with_description(
            "1", str(n), classifications=None, sales=None, dimensions={"weightNet": n}
        )
        | {"generalData": {"materialType": "FERT", "materialGroupDescription": n}}
        for n in range(4999)
    ]
    write_landing_file(folder, "flood.json", make_material("1"), *conflicting_documents)
    write_landing_file(folder, "good.json", make_material("2"))
    outcomes_df = load_folder(spark, folder, store.root, MONDAY)
    assert collect_sorted_tuples(outcomes_df, "status", "reason", "staged_rows") == [
        ("loaded", None, 1),
        ("rejected", "conflicting_material_rows", 5000**3),
    ]


def test_loads_unusual_filenames_and_rewrites_only_affected_buckets(
    spark, store, folder
):
    filenames = ["_x.json", ".y.json", "~base64~x.json", "d1/m.json", "d2/m.json"]
    for name in filenames:
        write_landing_file(
            folder,
            name,
            *(
                make_material_with_description(str(number), name)
                for number in range(20)
            ),
        )
    outcomes_df = load_folder(spark, folder, store.root, MONDAY)
    assert collect_sorted_tuples(outcomes_df, "filename", "status") == [
        (name, "loaded") for name in sorted(filenames)
    ]

    before = store.snapshot()
    write_landing_file(
        folder, "one more.json", make_material_with_description("7", "changed")
    )
    load_folder(spark, folder, store.root, TUESDAY)
    for target in TARGETS:
        old_dirs, new_dirs = (
            set(snapshot.folders(target.table))
            for snapshot in (before, store.snapshot())
        )
        assert (
            len(old_dirs) > 1
            and len(old_dirs - new_dirs) == len(new_dirs - old_dirs) == 1
        )
        assert collect_sorted_tuples(store.read(target.table), target.updated) == [
            (MONDAY,)
        ] * 19 + [(TUESDAY,)]
