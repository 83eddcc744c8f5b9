import tracemalloc
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

from mastermill.operators.schemas import build_string_schema
from mastermill.sources import folders, scratch
from mastermill.sources.csv_files import extract_csv_records, parse_csv_files
from mastermill.sources.envelopes import extract_documents, parse_envelopes
from tests.helpers import create_df, collect_sorted_tuples
from tests.odd_tables import FILENAMES

FILES_SCHEMA = build_string_schema(["filename", "body"])

# Synthetic file contents mapped to the expected error code (None if valid).
FILE_ERROR_CASES = {
    "": "empty_file",
    " \n": "malformed_json",
    '{"materials": [{"name": "intact"}, {"name": "cut': "malformed_json",
    '{"materials": []': "malformed_json",
    '{"materials": []}{"materials": []}': "malformed_json",
    '{"materials": []}, {"materials": []}': "malformed_json",
    '{"materials": []}]}': "malformed_json",
    "{'materials': []}": "malformed_json",
    '{"materials": [{"name": NaN}]}': "malformed_json",
    '{"materials": [{"name": 01.5}]}': "malformed_json",
    '{"materials": [{"name": 1.5, 2: 3}]}': "malformed_json",
    '[{"materials": []}]': "wrong_structure",
    '{"materials": {}}': "wrong_structure",
    '{"materials": [1]}': "wrong_structure",
    '{"materials": [{"generalData": ""}]}': "wrong_structure",
    '{"materials": [{"created": []}]}': "wrong_structure",
    '{"materials": [{"registrations": ["IN"]}]}': "wrong_structure",
    '{"materials": [{"sales": [{"distributionChains": [{"salesTexts": 1}]}]}]}': "wrong_structure",
    '{"materials": null}': "no_materials_list",
    '{"products": []}': "no_materials_list",
    ' {"sent": 1, "materials": [null, {"created": {"x": []}, "sales": null}]}\n': None,
}


def test_numbers_and_booleans_preserve_source_formatting(spark):
    literals = ["6", "1.50", "-0", "1E+5", "12345678901234567890.10", "true"]
    escaped_fragment = r'"a\\", "source": "x\": 1.50}"'
    bodies = [
        f'{{"materials": [{{"name" :\n {value} }}]}}'
        for value in (*literals, escaped_fragment)
    ]
    documents_df = extract_documents(
        create_df(spark, [("a.json", body) for body in bodies], FILES_SCHEMA)
    )
    expected = sorted([(name, None) for name in literals] + [("a\\", 'x": 1.50}')])
    assert collect_sorted_tuples(documents_df, "name", "source") == expected


def test_large_text_fields_are_not_truncated(spark):
    text = '\\"é: ,' * 400_000
    json_file = ("a.json", f'{{"materials": [{{"name": "{text}", "source": 1.0}}]}}')
    csv_file = ("a.csv", 'header\n"' + text.replace('"', '""') + '",x')
    documents_df = extract_documents(create_df(spark, [json_file], FILES_SCHEMA))
    assert collect_sorted_tuples(documents_df, "length(name)", "source") == [
        (2_000_000, "1.0")
    ]
    assert collect_sorted_tuples(
        extract_csv_records(create_df(spark, [csv_file], FILES_SCHEMA), "ab")
    ) == [("a.csv", text, "x")]


def test_non_utf8_file_is_flagged(spark, tmp_path):
    (tmp_path / "a.json").write_bytes(
        '{"materials": [{"name": "é"}]}'.encode("latin-1")
    )
    (tmp_path / "b.json").write_bytes('{"materials": [{"name": "é�"}]}'.encode())
    parsed_df = parse_envelopes(folders.read_folder(spark, str(tmp_path)))
    assert collect_sorted_tuples(parsed_df, "filename", "problem") == [
        ("a.json", "not_utf8"),
        ("b.json", None),
    ]


def test_csv_parsing_handles_nulls_quotes_and_newlines(spark):
    body = 'any header\r\n,""\n" a\r\nb ","say ""hi"", ok"\r\nNULL, \\\rx'
    assert collect_sorted_tuples(
        extract_csv_records(create_df(spark, [("a.csv", body)], FILES_SCHEMA), "ab"),
        "a",
        "b",
    ) == [
        (None, ""),
        (" a\r\nb ", 'say "hi", ok'),
        ("NULL", " \\\rx"),
    ]


def test_malformed_csv_files(spark):
    # Synthetic test data.
    cases = {
        'h\n1,"2': "unclosed_quote",
        "h\n1,2\n3": "wrong_field_count",
        "h": None,
        "": None,
    }
    parsed_df = parse_csv_files(
        create_df(spark, [("a.csv", body) for body in cases], FILES_SCHEMA), width=2
    )
    assert dict(collect_sorted_tuples(parsed_df, "body", "problem")) == cases


def test_restore_folder_round_trips_special_filenames(spark, tmp_path):
    files = [(name, f"é {name}\r\n") for name in FILENAMES[-8:]]
    files += [
        ("empty.json", ""),
        (".empty", ""),
        ("../outside.gz", "x"),
        ("~base64~.json", "y"),
    ]
    folder = tmp_path / "with blank"
    folders.restore_folder(create_df(spark, files, FILES_SCHEMA), str(folder))
    assert list(tmp_path.iterdir()) == [folder]
    assert collect_sorted_tuples(folders.read_folder(spark, str(folder))) == sorted(
        files
    )


def test_list_folder_uses_relative_paths_and_includes_hidden_and_empty_files(
    spark, tmp_path
):
    names = [
        "_x.json",
        ".y",
        "a+b %41.json",
        "d.json/m.json",
        "d.json/_e/m.json",
        "plain.json",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("x")
    (tmp_path / "empty.json").touch()
    listed_files = collect_sorted_tuples(
        folders.list_folder(spark, str(tmp_path)), "filename", "size"
    )
    assert listed_files == sorted([("empty.json", 0), *((name, 1) for name in names)])
    assert collect_sorted_tuples(
        folders.read_folder(spark, str(tmp_path / "_x.json"))
    ) == [("_x.json", "x")]
    unwatched_files = collect_sorted_tuples(
        folders.list_unwatched_files(spark, str(tmp_path)), "filename"
    )
    assert unwatched_files == [
        ("_x.json",),
        ("a+b %41.json",),
        ("d.json/_e/m.json",),
        ("empty.json",),
    ]


def test_flat_folder_listing_is_complete_and_distributed_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(vars(folders), "BATCH_NAMES", 7)
    names = [f"{n}.json" for n in range(200)] + [f"sub/{n}.json" for n in range(15)]
    (tmp_path / "sub").mkdir()
    for name in names:
        (tmp_path / name).touch()
    listing_df = folders.list_folder(spark, str(tmp_path))
    file_partitions = collect_sorted_tuples(
        listing_df.selectExpr("filename", "spark_partition_id() AS task")
    )
    assert [name for name, _ in file_partitions] == sorted(names)
    assert (
        max(Counter(partition_id for _, partition_id in file_partitions).values())
        < len(names) / 2
    )


def test_files_are_restored_in_batches_of_bounded_size(spark, tmp_path, monkeypatch):
    files_df = spark.range(0, 160, 1, 1).selectExpr(
        "concat(id, '.json') AS filename", "repeat(string(id % 10), 262144) AS body"
    )
    map_in_arrow = type(files_df).mapInArrow
    max_batch_bytes = 2 * folders.BATCH_BYTES
    oversized_count = spark.sparkContext.accumulator(0)

    def count_if_oversized(batch):
        oversized_count.add(batch.nbytes > max_batch_bytes)
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(count_if_oversized, batches)), schema
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", spy_map_in_arrow)
    original_conf = spark.conf.getAll
    folders.restore_folder(files_df, str(tmp_path))
    assert oversized_count.value == 0
    assert [file.stat().st_size for file in tmp_path.glob("*.json")] == [262144] * 160
    assert spark.conf.getAll == original_conf


def test_mounted_folder_listing_uses_bounded_memory(spark, tmp_path, monkeypatch):
    for n in range(20_000):
        (tmp_path / f"{n}.json").touch()
    dataframe_cls = type(spark.range(0))
    captured_funcs = []
    map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    monkeypatch.setitem(vars(folders), "BATCH_NAMES", 100)
    folders.list_folder(spark, str(tmp_path))
    assert sum(map(len, captured_funcs[0]([None]))) == 20_000
    tracemalloc.start()
    try:
        assert max(map(len, captured_funcs[0]([None]))) == 100
        assert tracemalloc.get_traced_memory()[1] < 500_000
    finally:
        tracemalloc.stop()


def test_list_folder_follows_symlinks_and_skips_broken_links(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub/a.json").write_text("xy")
    for link, target in {
        "b.json": "sub/a.json",
        "again": "sub",
        "broken": "nowhere",
    }.items():
        (tmp_path / link).symlink_to(target)
    listed_files = collect_sorted_tuples(
        folders.list_folder(spark, str(tmp_path)), "filename", "size"
    )
    assert listed_files == [("again/a.json", 2), ("b.json", 2), ("sub/a.json", 2)]


def test_temporary_folder_cleanup_preserves_other_scratch_data(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.temporary_folder(spark) as folder:
        assert folder.startswith(scratch.get_shared_folder(spark))
        assert scratch.materialize(spark.range(2), folder).count() == 2
    assert not Path(urlparse(folder).path).exists()
    assert retained_df.count() == 3


def test_report_cleans_up_intermediate_data(spark):
    shared_folder = Path(urlparse(scratch.get_shared_folder(spark)).path)
    paths_before = set(shared_folder.iterdir())
    run_report = scratch.keeping_only_its_result(
        lambda df: scratch.materialize(df).limit(2)
    )
    assert run_report(spark.range(5)).count() == 2
    assert len(set(shared_folder.iterdir()) - paths_before) == 1


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.some.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(ValueError, match="all executors share"):
        scratch.get_shared_folder(spark)
