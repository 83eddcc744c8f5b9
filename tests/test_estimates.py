"""Test the error bounds of approximate aggregations and model performance on held-out data."""

import math
from datetime import datetime, timedelta
from statistics import mean, median

import pytest
from pyspark.ml import PipelineModel

from mastermill.learning import gross_weights, material_groups, outliers
from mastermill.model.targets import MATERIAL
from mastermill.queries import insights
from mastermill.reports import feed
from mastermill.sources.tables import SCHEMAS, read_table
from tests import brute_force as slow
from tests.helpers import (
    assert_same_rows,
    create_df,
    collect_dicts,
    run_query,
    read_parquet_rows,
    collect_sorted_tuples,
)


def test_approx_distinct_materials_per_month_and_overall(spark, data_dir):
    rollup_rows = [
        row | {"month": month}
        for row in read_parquet_rows(data_dir, "material_docs")
        for month in (f"{row['sent_at']:%Y-%m}", None)
        if row["materialnumber"] and row["source"]
    ]
    groups = slow.group_rows(rollup_rows, ["source", "month"])
    estimates = collect_sorted_tuples(
        run_query(insights.approx_distinct_materials, spark, data_dir)
    )
    assert len(estimates) == len(groups)
    for source, month, doc_count, estimate in estimates:
        material_numbers = [row["materialnumber"] for row in groups[source, month]]
        assert doc_count == len(material_numbers)
        assert estimate == pytest.approx(len(set(material_numbers)), rel=0.05, abs=2)


def test_merges_large_overlapping_monthly_sketches(spark):
    docs_df = spark.range(600_000).selectExpr(
        "string(id % 400000) AS materialnumber",
        "'08' AS source",
        "make_timestamp_ntz(2024, 1 + id DIV 300000, 1, 0, 0, 0) AS sent_at",
    )
    estimates_df = feed.estimate_distinct_materials(
        feed.build_monthly_sketches(docs_df)
    )
    assert dict(
        collect_sorted_tuples(estimates_df, "sent_month", "material_estimate")
    ) == pytest.approx(
        {"2024-01": 300_000, "2024-02": 300_000, None: 400_000}, rel=0.02
    )


def test_delay_percentiles_are_within_rank_error_bounds(spark, data_dir):
    groups = slow.group_rows(read_parquet_rows(data_dir, "material_docs"), ["source"])
    estimates = collect_sorted_tuples(
        run_query(insights.approx_delivery_delay, spark, data_dir)
    )
    assert len(estimates) == 4 * len(groups)
    for source, percentile, doc_count, estimate in estimates:
        delays = [
            (d["arrived_at"] - d["sent_at"]) // timedelta(seconds=1)
            for d in groups[source,]
        ]
        assert doc_count == len(delays) and estimate in delays
        assert 100 * mean(delay < estimate for delay in delays) <= percentile + 0.5
        assert 100 * mean(delay <= estimate for delay in delays) >= percentile - 0.5


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_material_groups_are_predicted_for_held_out_rows(
    spark, store, sample_data, scale
):
    data_dir = str(sample_data / scale)
    materials_df = read_table(spark, data_dir, MATERIAL.table).filter(
        "countrycode = 'IN'"
    )
    rows = collect_dicts(material_groups.predict_groups(store, materials_df))
    train, test = (
        slow.group_rows(rows, ["split"])[split,] for split in ("train", "test")
    )

    accuracy = mean(row["predicted_group"] == row["known_group"] for row in test)
    assert accuracy >= 0.7
    assert 0.1 <= len(test) / len(train + test) <= 0.3
    assert not {row["materialnumber"] for row in train} & {
        row["materialnumber"] for row in test
    }
    assert {row["predicted_group"] for row in rows} <= {
        row["known_group"] for row in train
    }
    assert len(rows) == materials_df.count() and all(
        0 <= row["confidence"] <= 1 for row in rows
    )
    assert collect_sorted_tuples(store.read(material_groups.ACCURACY)) == [
        (len(test), pytest.approx(accuracy))
    ]

    saved_model = PipelineModel.load(store.snapshot().artifacts[material_groups.MODEL])
    assert_same_rows(
        material_groups.apply_group_classifier(
            saved_model, material_groups.build_group_examples(materials_df)
        ),
        rows,
    )


@pytest.mark.parametrize(("group", "confidence"), [(None, None), ("only", 1.0)])
def test_group_prediction_handles_zero_or_one_class(spark, store, group, confidence):
    materials = [
        {"materialnumber": str(n), "materialgroup": group or ""} for n in range(10)
    ]
    predictions_df = material_groups.predict_groups(
        store, create_df(spark, materials, MATERIAL.schema)
    )
    assert (
        collect_sorted_tuples(predictions_df, "predicted_group", "confidence")
        == [(group, confidence)] * 10
    )


def test_gross_weights_are_estimated_for_held_out_rows(spark, store, sample_data):
    docs_df = read_table(spark, str(sample_data / "sf0.01"), "material_docs")
    rows = collect_dicts(gross_weights.estimate_weights(store, docs_df))
    train, test = (
        slow.group_rows(rows, ["split"])[split,] for split in ("train", "test")
    )

    median_relative_error = median(
        abs(row["predicted_kg"] / row["gross_kg"] - 1) for row in test
    )
    assert median_relative_error <= 0.02
    assert 0.1 <= len(test) / len(train + test) <= 0.3
    assert all(0 < row["predicted_kg"] < math.inf for row in rows)
    assert collect_sorted_tuples(store.read(gross_weights.ERROR)) == [
        (len(test), pytest.approx(median_relative_error, rel=0.1))
    ]


def make_document_with_weights(
    doc_id, net_weight, gross_weight, family="seeds", unit="BAG"
):
    return {
        "doc_id": doc_id,
        "sent_at": datetime(2024, 1, 1),
        "materialnumber": str(doc_id),
        "source": "08",
        "generaldata": {"producthierarchylevel2": family},
        "dimensions": {
            "weightunit": "KG",
            "weightnet": net_weight,
            "weightgross": gross_weight,
        },
        "unitsofmeasure": [{"alternateunitofmeasure": unit}],
    }


def test_weight_estimate_is_null_without_training_data(spark, store):
    docs_df = create_df(
        spark,
        [
            make_document_with_weights(1, "2,5", "0"),
            make_document_with_weights(2, "n/a", "3"),
        ],
        SCHEMAS["material_docs"],
    )
    estimates_df = gross_weights.estimate_weights(store, docs_df)
    assert collect_sorted_tuples(estimates_df) == [
        ("1", "08", 2.5, None, "unlabelled", None)
    ]


def test_outliers_are_scored_relative_to_product_family(spark):
    documents = [make_document_with_weights(n, "5", "5.1") for n in range(30)]
    documents += [
        make_document_with_weights(n, "200", "230", "liquids", "DRUM")
        for n in range(30, 60)
    ]
    documents += [
        make_document_with_weights(60, "200", "230", "seeds", "DRUM"),
        make_document_with_weights(61, "5", "5100"),
    ]
    ranked_df = outliers.rank_material_outliers(
        create_df(spark, documents, SCHEMAS["material_docs"])
    )

    first, second, *rest = collect_sorted_tuples(
        ranked_df, "review_rank", "materialnumber", "reasons"
    )
    assert first[:2] == (1, "60") and "unit: DRUM (1 of 32)" in first[2]
    assert second[:2] == (2, "61") and second[2].startswith("gross weight")
    assert [rank for rank, _, _ in rest] == list(range(3, 63))


@pytest.mark.parametrize(
    "query",
    [
        insights.predict_material_group,
        insights.estimate_gross_weight,
        insights.unusual_materials,
    ],
)
def test_ml_queries_return_one_row_per_material_on_edge_case_data(
    spark, odd_dir, query
):
    material_keys = collect_sorted_tuples(
        run_query(query, spark, odd_dir), "materialnumber", "source"
    )
    assert len(set(material_keys)) == len(material_keys) > 0
