import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from mastermill.llm import queries
from mastermill.llm.arrays import splitmix64
from mastermill.llm.counting import Blocks
from mastermill.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from mastermill.llm.weighted_minhash import WeightedMinHashSampler
from tests.helpers import read_parquet_rows, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    replace_words,
    generate_text,
    add_conflicting_columns,
    words_of,
)


def brute_force_clusters(texts):
    """Label each text with its cluster's lowest index, comparing all pairs that share a shingle."""
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for text in set(texts) - {None}:
        words = words_of(text)
        shingle_counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        )
        for shingle in shingle_counts[text]:
            inverted_index[shingle].append(text)
    total_weights = Counter()
    intersections = Counter()
    corpus_size = len(texts) - texts.count(None)
    for shingle, postings in inverted_index.items():
        idf = 1 + math.log((1 + corpus_size) / (1 + len(postings)))
        for text in postings:
            total_weights[text] += shingle_counts[text][shingle] * idf
        for a, b in combinations(postings, 2):
            intersections[a, b] += (
                min(shingle_counts[a][shingle], shingle_counts[b][shingle]) * idf
            )
    cluster_ids = {text: texts.index(text) for text in shingle_counts}
    for (a, b), intersection in intersections.items():
        if intersection >= 0.8 * (total_weights[a] + total_weights[b] - intersection):
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = {
                text: min_id if cluster_id == max_id else cluster_id
                for text, cluster_id in cluster_ids.items()
            }
    return [
        (n, cluster_ids.get(text, n), cluster_ids.get(text, n) == n)
        for n, text in enumerate(texts)
    ]


def test_minhash_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    sampler = WeightedMinHashSampler(bands=3000, rows=1)
    features = splitmix64(np.arange(1, 701, dtype=np.uint64))
    left, right = rng.lognormal(1, 1, (2, 700))
    left[:100], right[300:] = 0, left[300:]
    collision_rate = np.mean(
        sampler.samples(features[100:], left[100:]) == sampler.samples(features, right)
    )
    assert collision_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.03
    )


@pytest.mark.parametrize(
    "settings",
    [{"blocks": Blocks(2, 2)}, {"sampler": WeightedMinHashSampler(bands=1, rows=0)}],
    ids=["two levels", "all in one bucket"],
)
def test_clusters_match_brute_force(spark, settings):
    texts = [
        None,
        None,
        "",
        " \n",
        "one two",
        "one\ttwo",
        "one three",
        "la " * 100,
        "la " * 10,
    ]
    texts += [
        generate_text("long", 20_000),
        replace_words(generate_text("long", 20_000), *range(0, 20_000, 500)),
    ]
    texts += [
        replace_words(generate_text("chain", 200), *range(0, 20 * n, 20))
        for n in range(11)
    ]
    texts += [
        replace_words(generate_text("hot"), n % 100, by=f"v{n}x") for n in range(30)
    ] + [generate_text("hot")] * 250
    for n in range(150):
        texts += [
            generate_text(n, 100),
            replace_words(generate_text(n, 100), *range(n % 7, 100, 30 + n)),
        ]
    clusters_df = near_duplicate_classes(
        add_conflicting_columns(documents(spark, texts), "node", "kept"), **settings
    )
    assert collect_sorted_tuples(clusters_df) == brute_force_clusters(texts)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    texts = [
        *[{"doc_id": 7, "text": generate_text(0)}] * 2,
        {"doc_id": 9, "text": replace_words(generate_text(0), 0)},
    ]
    texts += [{"doc_id": None, "text": generate_text(n)} for n in (0, 1)] + [
        {"doc_id": 1, "text": None}
    ]
    docs_df = add_conflicting_columns(documents(spark, texts), "key", "row")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, generate_text(1)),
        (1, None),
        (7, generate_text(0)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    rows = sorted(
        read_parquet_rows(corpus_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = brute_force_clusters([row["text"] for row in rows])
    assert collect_sorted_tuples(queries.near_dedup(spark, corpus_dir)) == expected
