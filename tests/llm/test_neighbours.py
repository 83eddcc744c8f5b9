import math

import numpy as np
import pytest

from mastermill.llm import neighbours, queries
from mastermill.llm.cross_polytope import CrossPolytope, hadamard
from tests.helpers import create_df, read_parquet_rows, collect_sorted_tuples
from tests.llm.corpora import add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


def compute_recall(result_df, vectors, k):
    """Check ranks and scores for every 20th vector and return mean recall@k against brute force."""
    rows = collect_sorted_tuples(result_df)
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        neighbour_rows = [row for row in rows if row[0] == query_id]
        ids = [row[2] for row in neighbour_rows]
        assert [row[1] for row in neighbour_rows] == list(range(1, k + 1))
        assert ids == sorted(set(ids), key=lambda n: (-scores[n], n))
        assert [row[3] for row in neighbour_rows] == pytest.approx(
            scores[ids], abs=1e-12
        )
        recalls.append(len(set(ids) & set(np.argsort(-scores, kind="stable")[:k])) / k)
    return np.mean(recalls)


def test_hadamard_transform_is_orthonormal():
    basis = hadamard(np.eye(16))
    assert np.allclose(basis @ basis.T, np.eye(16)) and np.allclose(np.abs(basis), 0.25)


def test_multi_probe_starts_at_query_bucket_and_visits_each_bucket_once():
    lsh = CrossPolytope(5, 3, 6)
    vectors = np.random.default_rng(0).normal(size=(9, 5))
    probes = lsh.probes(vectors, 64)
    assert (probes[..., 0] == lsh.buckets(7 * vectors)).all()
    assert (np.sort(probes.reshape(9, -1)) == np.arange(3 * 64)).all()
    assert (lsh.probes(vectors, 5) == probes[..., :5]).all()


def test_clustered_vectors_need_few_probes_and_skewed_buckets_are_split(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_CELLS", 24 * 400)
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(40, 24))[np.arange(3000) % 39]
        + rng.normal(size=(3000, 24)) / 5
    )
    vectors *= rng.uniform(0.8, 1.2, (3000, 1))
    vectors[2000:] = vectors[0]
    vectors[1500:2000] = vectors[1] + rng.normal(size=(500, 24)) / 1000
    embeddings_df = create_df(
        spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    result = neighbours.nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, 10, bucket_rows=16
    )
    assert result.probes <= 8 and result.recall >= 0.96
    assert compute_recall(result.neighbours, vectors, 10) >= 0.9


def test_outlier_query_still_returns_k_neighbours(spark):
    vectors = 1 + np.random.default_rng(2).normal(size=(1000, 16)) / 100
    vectors[20] *= -1
    embeddings_df = create_df(
        spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    result = neighbours.nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, 5
    )
    assert compute_recall(result.neighbours, vectors, 5) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (3, [2.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (1, [-1.0, 0.0, 5.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)]
    embeddings_df = add_conflicting_columns(
        create_df(spark, rows, EMBEDDINGS_SCHEMA), "shard", "score", "copy"
    )
    result = neighbours.nearest_neighbours(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10"), embeddings_df
    )
    assert collect_sorted_tuples(result.neighbours) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_df(spark, [], EMBEDDINGS_SCHEMA)
    assert neighbours.nearest_neighbours(empty_df, empty_df).neighbours.isEmpty()


def test_recall_on_sample_embeddings(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    rows = sorted(
        read_parquet_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    result_df = queries.neighbour_search(spark, data_dir)
    assert result_df.schema.toDDL().replace(" NOT NULL", "") == (
        "query_id BIGINT,rank INT,vec_id BIGINT,score DOUBLE"
    )
    assert (
        compute_recall(result_df, np.array([row["embedding"] for row in rows]), 20)
        >= 0.9
    )
