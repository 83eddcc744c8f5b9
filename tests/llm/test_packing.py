import random
from collections import Counter, defaultdict

import pytest

from mastermill.llm.packing import SEQUENCE_COSTS, best_fit_decreasing, pack_sequences
from tests.helpers import create_df, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import add_conflicting_columns

LENGTHS_SCHEMA = "doc_id LONG, n_tokens LONG"


def test_assigns_items_to_best_fit_bin_and_shrinks_capacities():
    bins, positions, capacities = best_fit_decreasing(
        [9, 7, 6, 1], {4: 5, 8: 8, 16: 17}
    )
    assert (bins, positions, capacities) == ([0, 0, 1, 1], [0, 9, 0, 6], [16, 8])
    assert best_fit_decreasing([5, 5, 5], {5: 6, 8: 8})[2] == [5, 5, 5]


@pytest.mark.parametrize(
    ("costs", "capacities"), [({4: 4, 8: 9}, [4, 4]), ({4: 5, 8: 9}, [8])]
)
def test_new_bins_use_capacity_with_lowest_cost_per_token(costs, capacities):
    assert best_fit_decreasing([2] * 4, costs)[2] == capacities


def test_packs_every_token_once_with_low_padding(spark):
    rng = random.Random(5)
    lengths = [
        (n, 700 if n % 3 == 0 else int(rng.lognormvariate(6, 1.2)) + 1)
        for n in range(6000)
    ]
    lengths += [(-1, 1_000_000), (-2, 8192), (-3, 8193)]
    lengths_df = create_df(spark, lengths, LENGTHS_SCHEMA)
    packed_df = pack_sequences(lengths_df, shard_pieces=2000)

    token_counts = Counter()
    sequences = defaultdict(list)
    for row in sorted(collect_dicts(packed_df), key=lambda row: row["piece"]):
        assert row["token_start"] == token_counts[row["doc_id"]] == row["piece"] * 8192
        token_counts[row["doc_id"]] += row["n_tokens"]
        sequences[row["sequence_id"]].append(
            (row["position"], row["n_tokens"], row["sequence_length"])
        )
    assert token_counts == dict(lengths)
    for pieces in sequences.values():
        total_tokens, offset = sum(size for _, size, _ in pieces), 0
        for position, size, capacity in sorted(pieces):
            assert (position, capacity) == (
                offset,
                min(n for n in SEQUENCE_COSTS if n >= total_tokens),
            )
            offset += size
    assert (
        token_counts.total() / sum(pieces[0][2] for pieces in sequences.values()) > 0.99
    )
    assert collect_sorted_tuples(
        pack_sequences(lengths_df.repartition(5), shard_pieces=2000)
    ) == collect_sorted_tuples(packed_df)


def test_empty_documents_get_no_sequence_and_duplicates_are_preserved(spark):
    rows = [(1, 0), (2, None), (3, -5), (None, 4), (None, 4)]
    packed_df = pack_sequences(
        add_conflicting_columns(
            create_df(spark, rows, LENGTHS_SCHEMA), "piece", "shard"
        )
    )
    assert collect_sorted_tuples(
        packed_df, "doc_id", "n_tokens", "position", "sequence_length"
    ) == [
        (None, 4, 0, 512),
        (None, 4, 4, 512),
        *((n, 0, None, None) for n in (1, 2, 3)),
    ]
    assert pack_sequences(create_df(spark, [], LENGTHS_SCHEMA)).isEmpty()


def test_duplicate_rows_do_not_skew_shards(spark):
    packed_df = pack_sequences(
        create_df(spark, [(None, 512)] * 4000, LENGTHS_SCHEMA), shard_pieces=500
    )
    shard_sizes = Counter(row["sequence_id"] % 8 for row in collect_dicts(packed_df))
    assert shard_sizes.total() == 4000 and max(shard_sizes.values()) < 800
