"""Tests for the query plan properties needed to scale to large, skewed data."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import DataFrameWriter

from mastermill.functions.sql import columns
from mastermill.jobs import publishing
from mastermill.operators import similarity
from mastermill.operators.combinations import explode_combinations
from mastermill.operators.graphs import connected_components
from mastermill.operators.groups import with_group_total
from mastermill.operators.joins import join_summary
from mastermill.operators.ordering import RangePartitionedGroups
from mastermill.operators.salting import join_salted
from mastermill.plans.branches import build_classification_pairs, build_sales_areas
from mastermill.queries import discover_queries
from mastermill.queries.statements import load_sql_statements
from mastermill.reports.file_checks import profile_key_paths
from mastermill.sources.folders import list_folder, with_bodies
from mastermill.sources.scratch import materialize
from mastermill.sources.tables import SCHEMAS, read_table
from tests.helpers import to_json_payload, create_df, collect_sorted_tuples


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling automatic broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.shuffle.partitions": "16",
        }
    )


@pytest.fixture
def hot_rows(spark, as_if_large):
    """Return 60,000 rows, a third of which share one hot key."""
    return spark.range(0, 60_000, 1, 8).selectExpr("id", "IF(id % 3 = 0, 0, id) AS k")


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_hot_key_ordering_is_spread_across_partitions(hot_rows):
    assert (
        get_max_partition_fraction(
            RangePartitionedGroups.of(hot_rows, ["k"], ["id"]).with_next("n", "id").rows
        )
        < 0.2
    )


def test_global_ordering_is_spread_across_partitions(hot_rows):
    assert (
        get_max_partition_fraction(
            RangePartitionedGroups.of(hot_rows, [], ["k", "id"]).with_position("n").rows
        )
        < 0.2
    )


def test_hot_key_group_total_is_spread_across_partitions(hot_rows):
    assert (
        get_max_partition_fraction(
            with_group_total(hot_rows, ["k"], "min", "id", "first", ["id"])
        )
        < 0.2
    )


def test_aqe_splits_hot_key_in_summary_join(hot_rows, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    summary_df = hot_rows.groupBy("k").agg(*columns(rows="count(*)"))
    assert get_max_partition_fraction(join_summary(hot_rows, summary_df, ["k"])) < 0.2


def test_salted_join_splits_hot_key_without_aqe_skew_join(hot_rows, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    joined_df = join_salted(hot_rows, hot_rows.groupBy("k").count(), "k", "id")
    assert get_max_partition_fraction(joined_df) < 0.2
    assert joined_df.count() == 60_000


@pytest.mark.parametrize("hub", [0, 1_500, 2_999])
def test_salting_hub_node_does_not_split_connected_component(spark, hub):
    roots_df = connected_components(
        spark.range(3_000).selectExpr("id AS node", f"{hub}L AS other")
    )
    assert collect_sorted_tuples(roots_df) == [(node, 0) for node in range(1, 3_000)]


def test_combinations_from_single_row_are_spread_across_partitions(spark, as_if_large):
    array_exprs = (
        f"transform(sequence(1, 60), {c} -> struct({c})) AS {c}s" for c in "xyz"
    )
    exploded_df = explode_combinations(
        spark.range(1).selectExpr("id", *array_exprs), ["id"], ["xs", "ys", "zs"]
    )
    assert get_max_partition_fraction(exploded_df) < 0.2


def test_processed_files_are_not_reopened(spark, tmp_path):
    (tmp_path / "new.json").write_text("{}")
    missing_files_df = spark.range(30_000).selectExpr(
        "concat(id, '.json') AS filename",
        "1L AS size",
        f"'{tmp_path.as_uri()}/absent' AS path",
    )
    listing_df = list_folder(spark, str(tmp_path)).union(missing_files_df)
    pending_df = with_bodies(listing_df.join(missing_files_df, "filename", "left_anti"))
    assert collect_sorted_tuples(pending_df) == [("new.json", "{}")]


def test_hot_key_classification_pairs_are_spread_across_partitions(spark, as_if_large):
    classes = (
        [{"name": str(n), "characteristics": [{"name": str(n)}]}] for n in range(400)
    )
    documents_df = create_df(
        spark, [{"classifications": c} for c in classes], SCHEMAS["material_docs"]
    )
    assert get_max_partition_fraction(build_classification_pairs(documents_df)) < 0.2


def test_small_vocabulary_yields_few_candidate_pairs_without_skew(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_ROWS", 5)
    rng = random.Random(1)
    token_sets = [
        (n % 2 == 0, sorted(rng.sample("abcdefghijklmnop", rng.randint(3, 8))))
        for n in range(1600)
    ]
    ranked_df = similarity.sort_tokens_by_frequency(
        create_df(spark, token_sets, "is_left BOOLEAN, tokens ARRAY<STRING>"), []
    )
    candidates_df = similarity.generate_candidate_pairs(
        materialize(ranked_df), [], Fraction(7, 10)
    )
    assert candidates_df.count() < 0.1 * 800**2
    assert get_max_partition_fraction(candidates_df) < 0.2


def test_scope_filters_are_pushed_down_to_scan(spark, odd_dir, as_if_large):
    plan = get_executed_plan(discover_queries()["materials_in_scope"](spark, odd_dir))
    assert (
        "EqualTo(generaldata.materialtype,FERT)" in plan.partition("PushedFilters")[2]
    )


@pytest.mark.parametrize(
    ("name", "leaves"),
    [("materials_in_scope", 8), ("units_typed", 7), ("packaging_levels", 4)],
)
def test_schema_pruning_reads_only_required_string_fields(
    spark, odd_dir, as_if_large, name, leaves
):
    plan = get_executed_plan(discover_queries()[name](spark, odd_dir))
    assert plan.partition("ReadSchema")[2].count(":string") == leaves


def test_material_history_scans_archive_once(spark, odd_dir):
    history_df = discover_queries()["material_history"](spark, odd_dir)
    history_df.collect()
    assert get_executed_plan(history_df).count("FileScan") == 1


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each table written to a store during the test."""
    plans, original_save = [], DataFrameWriter.save

    def capture_plan(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan)
    return plans


def test_superseded_documents_are_dropped_before_shuffle(
    spark, odd_dir, store, stored_plans
):
    publishing.publish_current_documents(
        store, read_table(spark, odd_dir, "material_docs")
    )
    (plan,) = stored_plans
    assert plan.count("might_contain(") == 1
    downstream_plan = plan.partition("might_contain(")[0]
    assert re.findall(r"- (Exchange|Sort) ", downstream_plan) == ["Sort", "Exchange"]
    assert "Broadcast" not in plan


def test_snapshot_uses_partial_aggregation_above_bloom_filter_key_limit(
    spark, odd_dir, store, stored_plans, monkeypatch
):
    monkeypatch.setattr(publishing, "MAX_FILTER_KEYS", 1)
    publishing.publish_current_documents(
        store, read_table(spark, odd_dir, "material_docs")
    )
    (plan,) = stored_plans
    assert re.findall("Join|Exchange|partial_max_by", plan) == [
        "Exchange",
        "partial_max_by",
    ]


def test_path_profile_shuffles_only_per_path_aggregates(
    spark, as_if_large, monkeypatch
):
    nested_document = None
    for _ in range(20):
        nested_document = {"d": [[nested_document]]}
    files = [
        (
            "a_20240202000000.json",
            to_json_payload(
                {"x": [{"y": 1}, {"y": None}, None], "x.y": 2}, nested_document
            ),
        ),
        (
            "b_20240101000000.json",
            to_json_payload({"x": "[{}]", "source": None}, None, {"x": [None]}),
        ),
        ("c.json", '{"materials": [{"x": {"gone": 1}, "x": {"y": 3}, "": {"": 4}}]}'),
    ]
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    assert collect_sorted_tuples(
        profile_key_paths(create_df(spark, files, "filename STRING, body STRING"))
    ) == [
        ("", False, 1, 1, 0, None),
        (".", False, 1, 1, 0, None),
        *(
            (".".join("d" * depth), False, 1, 1, 0, "20240202000000")
            for depth in range(1, 21)
        ),
        ("source", True, 1, 1, 1, "20240101000000"),
        ("x", False, 3, 4, 0, "20240101000000"),
        ("x.y", False, 2, 2, 1, "20240202000000"),
    ]
    (plan,) = plans
    assert re.findall(r"Exchange (\w+\(\w+)", plan) == ["hashpartitioning(path"]


def test_path_profile_uses_hash_aggregation_without_sorting(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("mastermill.reports.file_checks.materialize", lambda df: df)
    plan = get_executed_plan(
        profile_key_paths(read_table(spark, odd_dir, "landing_files"))
    )
    assert re.findall(r"\w+Aggregate|Sort", plan) == ["HashAggregate", "HashAggregate"]


def test_path_profile_preserves_version_strings_and_skips_invalid_files(spark):
    # Synthetic test files; the last three are intentionally invalid.
    files = [
        ("a_00000000000000.json", to_json_payload({"zero": 1})),
        ("b_00000000000009.json", to_json_payload({"zero": 1, "padded": None})),
        ("b_00000000000009.json", to_json_payload({"zero": 1, "padded": None})),
        ("c_99999999999999.json", to_json_payload({"padded": 1, "greatest": 1})),
        ("d_123.json", to_json_payload({"greatest": 1, "unversioned": 1}, {}, None)),
        ("e_00000000000001.json", to_json_payload()),
        ("f_00000000000001.json", ""),
        ("g_00000000000001.json", None),
        (None, to_json_payload({"nameless": 1})),
    ]
    assert collect_sorted_tuples(
        profile_key_paths(create_df(spark, files, "filename STRING, body STRING"))
    ) == [
        ("greatest", False, 2, 2, 0, "99999999999999"),
        ("padded", False, 3, 3, 2, "00000000000009"),
        ("unversioned", False, 1, 1, 0, None),
        ("zero", False, 3, 3, 0, "00000000000000"),
    ]
    assert (
        collect_sorted_tuples(
            profile_key_paths(create_df(spark, [], "filename STRING, body STRING"))
        )
        == []
    )


@pytest.mark.parametrize(
    "name",
    [
        "document_path_census",
        *(name for name in load_sql_statements() if not name.startswith("stream_")),
    ],
)
def test_reports_avoid_cartesian_joins_and_python_udfs(
    spark, odd_dir, as_if_large, monkeypatch, name
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    plans.append(get_executed_plan(discover_queries()[name](spark, odd_dir)))
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", "".join(plans)
    )
