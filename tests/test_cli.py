import json
from datetime import date

from mastermill.cli import main
from mastermill.model.market import DEFAULT_MARKET
from mastermill.queries.targets import target_integrity
from tests.helpers import write_landing_file, make_material, collect_sorted_tuples


def test_load_folder_uses_custom_market_config(spark, tmp_path):
    landing_dir, store_dir, output_dir = (
        str(tmp_path / name) for name in ("landing", "store", "output")
    )
    halb_only_rule = {
        "reason": "material_type",
        "field": "materialtype",
        "codes": ["HALB"],
    }
    market_config = {
        "country": "LK",
        "codes": DEFAULT_MARKET.codes,
        "scope": {"P4": [halb_only_rule]},
    }
    config_path = tmp_path / "market.json"
    config_path.write_text(json.dumps(market_config))
    write_landing_file(
        landing_dir,
        "a.json",
        make_material("1"),
        make_material("2", source="P4", generalData={"materialType": "HALB"}),
    )

    main(
        [
            "load-folder",
            landing_dir,
            store_dir,
            "--market",
            str(config_path),
            "--load-date",
            "2025-03-03",
        ]
    )
    main(["show", store_dir, "material_target", "--output", output_dir])

    loaded_rows = collect_sorted_tuples(
        spark.read.parquet(output_dir), "materialnumber", "countrycode", "created_date"
    )
    assert loaded_rows == [("2", "LK", date(2025, 3, 3))]


def test_stages_and_loads_json_lines(spark, store, tmp_path, capsys):
    jsonl_path = tmp_path / "part 1.jsonl"
    jsonl_path.write_text(
        "\n".join(json.dumps(make_material(number)) for number in "12")
    )

    main(["stage", str(jsonl_path), store.root, "--format", "json-lines"])
    main(["load-stage", store.root])

    assert "rows_inserted" in capsys.readouterr().out
    units = collect_sorted_tuples(
        store.read("unit_target"), "materialnumber", "filename"
    )
    assert units == [("1", "part 1.jsonl"), ("2", "part 1.jsonl")]


def test_outer_stage_export_supports_desktop_headers(spark, store, tmp_path):
    write_landing_file(
        tmp_path / "landing",
        "a.json",
        make_material("1", dimensions={"weightUnit": "KG"}),
    )
    main(["stage", str(tmp_path / "landing"), store.root, "--outer"])
    main(["export-csv", store.root, "--desktop-headers"])
    exported_df = store.read("material_stage_csv")
    assert collect_sorted_tuples(
        exported_df, "description", "weightUnit", "uom_weightunit"
    ) == [("Seed 1", "KG", None)]


def test_runs_query_by_name(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "output")
    main(["query", "target_integrity", odd_dir, "--output", output_dir])
    assert collect_sorted_tuples(
        spark.read.parquet(output_dir)
    ) == collect_sorted_tuples(target_integrity(spark, odd_dir))
