"""Approximate maximum inner product search using multiprobe cross-polytope LSH."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from mastermill.llm.arrays import lengths_to_offsets, run_offsets, to_lists
from mastermill.llm.cross_polytope import MAX_BATCH_CELLS, CrossPolytope
from mastermill.llm.frames import checkpoint_table, ensure_parallelism
from mastermill.operators.salting import join_salted
from mastermill.sources.scratch import temporary_folder

SHARD_CELLS = 1 << 22
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, the ``probes`` per table, and the recall on the tuning queries."""

    neighbours: DataFrame
    probes: int
    recall: float


def nearest_neighbours(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = 20,
    tables: int = 6,
    bucket_rows: int = 128,
    target_recall: float = 0.96,
    tuning_queries: int = 200,
) -> SearchResult:
    """Find each query's top ``k`` rows of ``embeddings`` by inner product, excluding self-matches.

    Each embedding is hashed by direction into ``tables`` hash tables, with about ``bucket_rows``
    rows per bucket. Up to ``tuning_queries`` queries are run by brute force to tune the probe count
    for ``target_recall``, so difficult data increases runtime rather than reducing recall. Queries
    and embeddings are cogrouped into shards of adjacent buckets, where all candidates are scored
    exactly. Large shards are split into tiles, never capped. Queries with fewer than ``k`` matches
    are retried with more probes.

    Both inputs need ``vec_id`` and ``embedding`` columns. The neighbours have ``query_id``,
    ``rank`` (1-based), ``vec_id`` and a double-precision ``score``; ties go to the smaller id. Rows
    with a null id are dropped, as are vectors that are null, empty, all zero, or contain a null or
    non-finite value. Shorter vectors are zero-padded. Duplicate rows count once, other columns are
    ignored, and the result is empty if either input is empty.
    """
    spark = embeddings.sparkSession
    with temporary_folder(spark) as scratch_dir:
        queries = checkpoint_table(_filter_valid_embeddings(queries), scratch_dir)
        # Identical vectors tie, so only the first k ids are needed, plus one for a self-match.
        duplicate_window = Window.partitionBy("embedding").orderBy("vec_id")
        corpus = _filter_valid_embeddings(embeddings).withColumn(
            "copy", F.dense_rank().over(duplicate_window)
        )
        corpus = checkpoint_table(
            corpus.where(F.col("copy") <= k + 1).drop("copy").distinct(), scratch_dir
        )
        num_vectors, dimensions = corpus.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        query_dimensions = queries.agg(F.max(F.size("embedding"))).first()[0]
        if not dimensions or not query_dimensions:
            return SearchResult(
                _top_k_matches(spark.createDataFrame([], _MATCH_SCHEMA), k), 0, 1.0
            )

        bits = max(1, round(math.log2(num_vectors / bucket_rows)))
        lsh = CrossPolytope(max(dimensions, query_dimensions), tables, bits)
        sample = (
            queries.orderBy(F.xxhash64("vec_id"), "vec_id")
            .limit(tuning_queries)
            .toArrow()
        )
        tuned_probes, recall = _tune_probes(sample, corpus, lsh, k, target_recall)

        tile_rows = max(1, SHARD_CELLS // lsh.dimensions)
        num_shards = max(
            2 * num_vectors / tile_rows,
            spark.sparkContext.defaultParallelism / tables,
            1,
        )
        shard_bits = max(0, bits - math.ceil(math.log2(num_shards)))
        sharded_corpus = checkpoint_table(
            _route_to_shards(corpus, lsh, 1, shard_bits), scratch_dir
        )

        def search(pending_queries: DataFrame, num_probes: int) -> DataFrame:
            sharded_queries = checkpoint_table(
                _route_to_shards(pending_queries, lsh, num_probes, shard_bits),
                scratch_dir,
            )
            matches = _cogroup_tiles(
                sharded_queries, sharded_corpus, tile_rows
            ).applyInArrow(
                lambda left, right: _search_tile(left, right, lsh.dimensions, k),
                _MATCH_SCHEMA,
            )
            top_matches = checkpoint_table(_top_k_matches(matches, k))
            completed_ids = top_matches.where(F.col("rank") == k).select("query_id")
            retry_queries = pending_queries.join(
                completed_ids.toDF("vec_id"), "vec_id", "left_anti"
            )
            if num_probes == 1 << bits or retry_queries.isEmpty():
                return top_matches
            retry_matches = search(retry_queries, min(8 * num_probes, 1 << bits))
            return top_matches.join(completed_ids, "query_id", "left_semi").union(
                retry_matches
            )

        return SearchResult(search(queries, tuned_probes), tuned_probes, recall)


def _filter_valid_embeddings(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("bigint(vec_id) AS vec_id", "embedding AS embedding").where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches per query. Spark limits each group before shuffling."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.select(
        "query_id", F.dense_rank().over(rank_window).alias("rank"), *matches.columns[1:]
    )
    return ranked.where(F.col("rank") <= k).distinct()


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(rows), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    ).to_numpy()
    return matrix


def _tune_probes(
    sample: pa.Table, rows: DataFrame, lsh: CrossPolytope, k: int, target: float
) -> tuple[int, float]:
    """Return the minimum probe count for ``target`` recall on the sample, and the actual recall."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = _TopKCandidates(sample, lsh.dimensions, k)
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            vectors = _to_matrix(batch, lsh.dimensions)
            top_k.offer(np.arange(len(sample)), ids, vectors)
        yield from top_k.matches().to_batches()

    # Small enough to broadcast and collect: at most k true neighbours per tuning query.
    ground_truth = (
        F.broadcast(
            _top_k_matches(rows.mapInArrow(search_brute_force, _MATCH_SCHEMA), k)
        )
        .join(rows, "vec_id")
        .toArrow()
    )
    if not len(ground_truth):
        return 1, 1.0
    true_buckets = lsh.buckets(_to_matrix(ground_truth, lsh.dimensions))
    query_indices = pc.index_in(
        ground_truth["query_id"], sample["vec_id"].combine_chunks()
    ).to_numpy()
    vectors = _to_matrix(sample, lsh.dimensions)
    max_probes = 1
    while True:
        max_probes = min(4 * max_probes, 1 << lsh.bits)
        probes_needed = np.empty(len(ground_truth), np.int64)
        for i in np.unique(query_indices):
            hits = (
                lsh.probes(vectors[[i]], max_probes)
                == true_buckets[query_indices == i, :, None]
            ).any(axis=1)
            probes_needed[query_indices == i] = (
                np.where(hits.any(axis=1), hits.argmax(axis=1), max_probes) + 1
            )
        num_probes = int(np.quantile(probes_needed, target, method="inverted_cdf"))
        if num_probes <= max_probes:
            return num_probes, float(np.mean(probes_needed <= num_probes))


def _route_to_shards(
    rows: DataFrame, lsh: CrossPolytope, num_probes: int, shard_bits: int
) -> DataFrame:
    """Emit each row once per ``shard`` it probes, with the ``buckets`` probed in that shard."""
    batch_size = max(1, MAX_BATCH_CELLS // (lsh.tables * num_probes * lsh.dimensions))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            source[i : i + batch_size]
            for source in batches
            for i in range(0, len(source), batch_size)
        ):
            buckets = np.sort(
                lsh.probes(_to_matrix(batch, lsh.dimensions), num_probes)
            ).reshape(len(batch), -1)
            row_indices, shard_starts = np.nonzero(
                np.diff(buckets >> shard_bits, prepend=-1)
            )
            offsets = np.append(
                row_indices * buckets.shape[1] + shard_starts, buckets.size
            )
            routed = batch.take(row_indices).append_column(
                "shard", pa.array(buckets[row_indices, shard_starts] >> shard_bits)
            )
            yield routed.append_column("buckets", to_lists(buckets.ravel(), offsets))

    schema = f"{rows.schema.toDDL()}, shard long, buckets array<long>"
    return ensure_parallelism(rows).mapInArrow(route, schema)


def _cogroup_tiles(
    queries: DataFrame, corpus: DataFrame, tile_rows: int
) -> PandasCogroupedOps:
    """Cogroup both inputs by shard and tile, with up to about ``tile_rows`` rows per side."""

    def count_splits(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy("shard").agg(
            F.expr(f"int(ceil(count(*) / {tile_rows})) AS {axis}_cuts")
        )

    grid = count_splits(queries, "x").join(count_splits(corpus, "y"), "shard")

    def group_by_tile(df: DataFrame, hash_axis: str, replica_axis: str) -> GroupedData:
        return (
            join_salted(df, grid, "shard", "vec_id")
            .selectExpr(
                *df.columns,
                f"pmod(hash(vec_id), {hash_axis}_cuts) AS {hash_axis}",
                f"explode(sequence(0, {replica_axis}_cuts - 1)) AS {replica_axis}",
            )
            .groupBy("shard", "x", "y")
        )

    return group_by_tile(queries, "x", "y").cogroup(group_by_tile(corpus, "y", "x"))


def _search_tile(
    queries: pa.Table, corpus: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Score the vectors in each bucket against the queries that probe it."""
    top_k = _TopKCandidates(queries, dimensions, k)
    ids = corpus["vec_id"].to_numpy()
    vectors = _to_matrix(corpus, dimensions)
    query_buckets = _group_by_bucket(queries)
    corpus_buckets = _group_by_bucket(corpus)
    for bucket in query_buckets.keys() & corpus_buckets.keys():
        top_k.offer(
            query_buckets[bucket],
            ids[corpus_buckets[bucket]],
            vectors[corpus_buckets[bucket]],
        )
    return top_k.matches()


def _group_by_bucket(rows: pa.Table) -> dict[int, np.ndarray]:
    bucket_lists = rows["buckets"].combine_chunks()
    buckets = bucket_lists.flatten().to_numpy()
    row_indices = pc.list_parent_indices(bucket_lists).to_numpy()
    order = np.argsort(buckets)
    offsets = run_offsets(buckets[order])
    return {
        buckets[order[start]]: row_indices[order[start:stop]]
        for start, stop in pairwise(offsets)
    }


class _TopKCandidates:
    """Tracks the running top ``k`` candidates for each query in a batch.

    Rounding in matrix products varies by position, so they are only used to shortlist candidates,
    with a tolerance. Final scores are computed per pair so that identical vectors tie exactly.
    """

    def __init__(self, queries: pa.Table, dimensions: int, k: int) -> None:
        self._ids = queries["vec_id"].to_numpy()
        self._vectors = _to_matrix(queries, dimensions)
        self._slack = 1e-12 * np.abs(self._vectors).sum(axis=1)
        self._top = np.full((len(queries), k), -np.inf)
        self._k = k
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._untrimmed = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score ``vectors`` against the queries at ``query_indices`` and update the candidates."""
        batch_size = max(1, MAX_BATCH_CELLS // 8 // max(len(ids), 1))
        max_abs = np.abs(vectors).max(initial=0)
        for batch in (
            query_indices[i : i + batch_size]
            for i in range(0, len(query_indices), batch_size)
        ):
            not_self = self._ids[batch, None] != ids
            approx_scores = np.where(
                not_self, self._vectors[batch] @ vectors.T, -np.inf
            )
            merged = np.concatenate([self._top[batch], approx_scores], axis=1)
            self._top[batch] = np.partition(merged, -self._k)[:, -self._k :]
            thresholds = self._top[batch, 0] - self._slack[batch] * max_abs
            query_rows, vector_rows = np.nonzero(
                not_self & (approx_scores >= thresholds[:, None])
            )
            scores = (self._vectors[batch[query_rows]] * vectors[vector_rows]).sum(
                axis=1
            )
            self._found.append((batch[query_rows], ids[vector_rows], scores))
            self._untrimmed += len(vector_rows)
            if self._untrimmed > MAX_BATCH_CELLS:
                self._trim()

    def matches(self) -> pa.Table:
        """Return the top ``k`` candidates per query as ``_MATCH_SCHEMA`` rows."""
        self._trim()
        query_indices, ids, scores = self._found[0]
        return pa.table(
            {"query_id": self._ids[query_indices], "vec_id": ids, "score": scores}
        )

    def _trim(self) -> None:
        query_indices, ids, scores = map(np.concatenate, zip(*self._found, strict=True))
        order = np.lexsort((ids, -scores, query_indices))
        ranks = (
            np.arange(len(order))
            - lengths_to_offsets(np.bincount(query_indices))[query_indices[order]]
        )
        top_k = order[ranks < self._k]
        self._found, self._untrimmed = [
            (query_indices[top_k], ids[top_k], scores[top_k])
        ], 0
