"""Near-duplicate document clustering using weighted MinHash over TF-IDF shingles."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mastermill.llm.arrays import offsets_to_row_indices
from mastermill.llm.counting import (
    REQUEST_SCHEMA,
    Blocks,
    KeyCounter,
    distinct,
    read_totals,
)
from mastermill.llm.frames import checkpoint_table
from mastermill.llm.weighted_minhash import (
    WeightedMinHashSampler,
    weighted_intersection,
    pack_set,
)
from mastermill.llm.words import TokenizedTexts
from mastermill.operators.graphs import connected_components
from mastermill.operators.salting import find_hot_keys, join_salted
from mastermill.sources.scratch import temporary_folder

TILE_ROWS = 256
ROUNDING_TOLERANCE = 1e-6

# ``shared`` is the portion of a text's ``weight`` from shingles that also occur in other texts.
_WEIGHTED_SET_SCHEMA = pa.schema(
    {
        "node": pa.string(),
        "weight": pa.float64(),
        "shared": pa.float64(),
        "shingles": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    sampler: WeightedMinHashSampler | None = None,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Cluster documents connected by a weighted Jaccard similarity of at least ``threshold``.

    1. Exact duplicates are collapsed into one node. Each shingle has weight
       ``tf * (1 + ln((1 + N) / (1 + df)))``, where N is the number of documents and df is the
       number of distinct texts containing the shingle, both counted over the whole corpus.
    2. Texts with too little weight in shared shingles cannot match and are pruned. The rest are
       MinHashed and split into LSH bands; the defaults miss 1 in 20,000 pairs at similarity 0.8.
    3. The members of each bucket are verified against one hub, which merges large duplicate groups
       in linear time. Members still in different clusters are then verified pairwise, unless a
       similarity bound rules them out. Buckets are never capped and no candidate edge is lost.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id in the cluster) and
    ``kept`` (whether the two are equal). A text shorter than a shingle is treated as one shingle,
    so texts without words form one cluster. Each null text is a singleton cluster. Texts are never
    truncated. Duplicate rows get identical results, and a null id is kept only if its cluster has
    no non-null ids. Other columns are ignored, and empty input produces empty output.
    """
    clusters = _classify(
        docs, threshold, shingle_words, sampler or WeightedMinHashSampler(), blocks
    )
    return clusters.selectExpr("doc_id", "class_id", "doc_id <=> class_id AS kept")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the rows that ``near_duplicate_classes`` keeps, deduplicated by id and text."""
    clusters = _classify(docs, threshold, shingle_words, WeightedMinHashSampler(), None)
    canonical_keys = clusters.where("doc_id <=> class_id").select(
        F.struct("doc_id", "node").alias("key")
    )
    keyed_docs = docs.select(
        F.struct(*_identity_columns()).alias("key"), F.struct("*").alias("row")
    )
    return (
        keyed_docs.join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _identity_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2("text", 256).substr(1, 32).alias("node"),
    ]


def _classify(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    sampler: WeightedMinHashSampler,
    blocks: Blocks | None,
) -> DataFrame:
    """Return ``doc_id``, ``node`` (a hash of the text) and ``class_id`` for every row."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    with temporary_folder(spark) as scratch_dir:
        doc_nodes = docs.select(
            *_identity_columns(), F.octet_length("text").alias("bytes")
        )
        doc_nodes = checkpoint_table(doc_nodes, scratch_dir)
        num_docs, text_bytes = doc_nodes.agg(F.count("node"), F.sum("bytes")).first()
        blocks = blocks or Blocks.covering(
            text_bytes or 0, spark.sparkContext.defaultParallelism
        )
        weighter = _ShingleWeighter(
            shingle_words, threshold - ROUNDING_TOLERANCE, num_docs, sampler, blocks
        )
        weighted_sets = checkpoint_table(weighter.weighted_sets(docs), scratch_dir)
        components = _find_connected_components(
            weighted_sets, threshold - ROUNDING_TOLERANCE, scratch_dir
        )

        non_null_docs = doc_nodes.where("node IS NOT NULL")
        node_stats = non_null_docs.groupBy("node").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("count")
        )
        nodes = node_stats.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        nodes = checkpoint_table(nodes, scratch_dir)
        root_stats = nodes.groupBy("root").agg(
            F.min("first").alias("class_id"), F.count("*").alias("count")
        )
        node_clusters = join_salted(
            nodes,
            root_stats.drop("count"),
            "root",
            "node",
            find_hot_keys(root_stats, "root"),
        )
        clusters = join_salted(
            non_null_docs, node_clusters, "node", "doc_id", find_hot_keys(nodes, "node")
        )
        null_docs = doc_nodes.where("node IS NULL").selectExpr(
            "doc_id", "node", "doc_id AS class_id"
        )
        return checkpoint_table(
            clusters.select(*null_docs.columns).unionByName(null_docs)
        )


@dataclass(frozen=True)
class _ShingleWeighter:
    """Converts texts to weighted shingle sets, counting document frequencies block by block."""

    shingle_words: int
    threshold: float
    documents: int
    sampler: WeightedMinHashSampler
    blocks: Blocks

    def weighted_sets(self, docs: DataFrame) -> DataFrame:
        """Return a ``_WEIGHTED_SET_SCHEMA`` row per distinct text with enough overlap to match."""
        texts = docs.where("text IS NOT NULL").select(
            _identity_columns()[1], F.col("text").alias("text")
        )
        texts = texts.mapInArrow(_deduplicate_within_partition, texts.schema)
        partitioned = texts.withColumn("block", self.blocks.number("node")).repartition(
            "block"
        )
        by_block = partitioned.dropDuplicates(["block", "node"]).groupBy("block")
        requests = by_block.applyInArrow(lambda block: self._ask(block), REQUEST_SCHEMA)
        frequencies = KeyCounter(self.blocks).replies(requests).groupBy("receiver")
        return by_block.cogroup(frequencies).applyInArrow(
            lambda block, replies: self._weigh(block, replies),
            from_arrow_schema(_WEIGHTED_SET_SCHEMA),
        )

    def _ask(self, block: pa.Table) -> pa.Table:
        shingles, _, shingle_indices, _ = self._shingles(block["text"])
        block_id = block["block"][0].as_py()
        return KeyCounter(self.blocks).requests(
            block_id, shingles[None], np.bincount(shingle_indices)
        )

    def _weigh(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        shingles, text_indices, shingle_indices, term_freqs = self._shingles(
            block["text"]
        )
        doc_freqs = read_totals(replies)[shingle_indices]
        weights = (
            term_freqs * (1 + np.log((1 + self.documents) / (1 + doc_freqs)))
        ).astype(np.float32)
        totals = np.bincount(text_indices, weights)
        shared = np.bincount(text_indices, weights * (doc_freqs > 1))
        offsets = np.searchsorted(text_indices, np.arange(len(block) + 1))
        rows = []
        for i in np.flatnonzero(shared >= self.threshold * totals):
            text_slice = slice(offsets[i], offsets[i + 1])
            features = shingles[shingle_indices[text_slice]]
            is_shared = doc_freqs[text_slice] > 1
            rows.append(
                {
                    "node": block["node"][i].as_py(),
                    "weight": totals[i],
                    "shared": shared[i],
                    "shingles": pack_set(
                        features[is_shared], weights[text_slice][is_shared]
                    ),
                    "buckets": self.sampler.band_keys(features, weights[text_slice]),
                }
            )
        return pa.Table.from_pylist(rows, _WEIGHTED_SET_SCHEMA)

    def _shingles(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
        """Return the sorted distinct shingle hashes and their per-text counts in COO format.

        The last three arrays hold the text index, shingle index and count of each distinct pair.
        """
        words = TokenizedTexts(texts)
        starts = words.window_starts(self.shingle_words)
        short_indices = np.flatnonzero(np.diff(words.bounds) < self.shingle_words)
        text_indices = np.concatenate(
            [offsets_to_row_indices(words.bounds)[starts], short_indices]
        )
        stops = np.concatenate(
            [starts + self.shingle_words, words.bounds[short_indices + 1]]
        )
        starts = np.concatenate([starts, words.bounds[short_indices]])
        (shingles,), shingle_indices = distinct(words.hash_runs(starts, stops, lanes=1))
        pairs, counts = np.unique(
            text_indices << 32 | shingle_indices, return_counts=True
        )
        return shingles, pairs >> 32, pairs & 0xFFFFFFFF, counts


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate map-side, so each text is shuffled to its block at most once per scan task."""
    seen: set[str] = set()
    for batch in batches:
        unseen = {
            node: i
            for i, node in enumerate(batch["node"].to_pylist())
            if node not in seen
        }
        seen.update(unseen)
        yield batch.take(pa.array(unseen.values(), pa.int64()))


def _find_connected_components(
    weighted_sets: DataFrame, threshold: float, scratch_dir: str
) -> DataFrame:
    """Return each ``node`` and its component ``root``, with verified same-bucket pairs as edges."""
    entries = weighted_sets.selectExpr(
        "node", "weight", "shared", "explode(buckets) AS bucket"
    )
    # Use the text with the highest shared fraction as the hub: the others often derive from it.
    hub = F.expr("max(struct(shared / weight AS share, weight, node)).node AS hub")
    buckets = (
        entries.groupBy("bucket")
        .agg(hub, F.count("*").alias("count"))
        .where("count > 1")
    )
    entries = join_salted(
        entries, buckets, "bucket", "node", find_hot_keys(buckets, "bucket")
    )
    entries = checkpoint_table(entries, scratch_dir)

    hub_pairs = (
        entries.where("node != hub").selectExpr("node", "hub AS other").distinct()
    )
    hub_pairs = checkpoint_table(_measure(hub_pairs, weighted_sets), scratch_dir)
    components = connected_components(
        hub_pairs.where(F.col("similarity") >= threshold), scratch_dir
    )

    enriched_entries = (
        entries.join(
            hub_pairs.withColumnRenamed("other", "hub"), ["node", "hub"], "left"
        )
        .join(components, "node", "left")
        .selectExpr(
            "bucket",
            "node",
            "weight",
            "shared",
            "coalesce(root, node) AS root",
            "1 - coalesce(similarity, 1) AS from_hub",
        )
    )
    candidates = checkpoint_table(
        _candidate_pairs(checkpoint_table(enriched_entries, scratch_dir), threshold),
        scratch_dir,
    )
    if candidates.isEmpty():
        return components
    edges = (
        _measure(candidates, weighted_sets)
        .where(F.col("similarity") >= threshold)
        .select("node", "other")
    )
    return connected_components(edges.union(components), scratch_dir)


def _candidate_pairs(entries: DataFrame, threshold: float) -> DataFrame:
    """Return the same-bucket pairs that could still merge two clusters.

    Only members outside the bucket's largest cluster need to be paired with the rest, and large
    buckets are split into tiles. Two exact bounds prune pairs before scoring: the intersection
    cannot exceed either text's shared weight, and Jaccard distances from the hub must satisfy the
    triangle inequality.
    """
    largest_clusters = (
        entries.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(F.expr("max(struct(count, root)) AS main"), F.sum("count").alias("count"))
        .where("main.count < count")
    )
    members = join_salted(
        entries,
        largest_clusters,
        "bucket",
        "node",
        find_hot_keys(largest_clusters, "bucket"),
    )
    members = members.selectExpr(
        "bucket",
        "struct(node, root, weight, shared, from_hub, root = main.root AS is_main) AS member",
        f"int(ceil((count - main.count) / {TILE_ROWS})) AS across",
        f"int(ceil(count / {TILE_ROWS})) AS down",
    )
    non_main_members = members.where("NOT member.is_main").selectExpr(
        "bucket",
        "member AS a",
        "pmod(hash(member.node), across) AS x",
        "explode(sequence(0, down - 1)) AS y",
    )
    all_members = members.selectExpr(
        "bucket",
        "member AS b",
        "explode(sequence(0, across - 1)) AS x",
        "pmod(hash(member.node), down) AS y",
    )
    return (
        non_main_members.join(all_members, ["bucket", "x", "y"])
        .where("a.root != b.root AND (b.is_main OR a.node < b.node)")
        .where(
            f"least(a.shared, b.shared) * {1 + threshold} >= (a.weight + b.weight) * {threshold}"
        )
        .where(f"abs(a.from_hub - b.from_hub) <= {1 - threshold}")
        .selectExpr(
            "least(a.node, b.node) AS node", "greatest(a.node, b.node) AS other"
        )
        .distinct()
    )


def _measure(pairs: DataFrame, weighted_sets: DataFrame) -> DataFrame:
    """Compute the exact weighted Jaccard ``similarity`` of each (``node``, ``other``) pair."""

    @F.arrow_udf("double")
    def compute_intersections(left: pa.Array, right: pa.Array) -> pa.Array:
        values = (
            weighted_intersection(a.as_py(), b.as_py())
            for a, b in zip(left, right, strict=True)
        )
        return pa.array(values, pa.float64())

    def join_sets(df: DataFrame, join_key: str, salt_col: str) -> DataFrame:
        lookup_df = weighted_sets.selectExpr(
            f"node AS {join_key}", f"struct(weight, shingles) AS {join_key}_set"
        )
        return join_salted(
            df,
            lookup_df,
            join_key,
            salt_col,
            find_hot_keys(pairs.groupBy(join_key).count(), join_key),
        )

    return (
        join_sets(join_sets(pairs, "other", "node"), "node", "other")
        .withColumn(
            "common", compute_intersections("node_set.shingles", "other_set.shingles")
        )
        .selectExpr(
            "node",
            "other",
            "common / (node_set.weight + other_set.weight - common) AS similarity",
        )
    )
