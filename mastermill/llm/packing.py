"""Packing documents into training sequences of several permitted lengths."""

import bisect
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastermill.llm.frames import checkpoint_table, with_partition_key

# Cost in tokens for each sequence length: fixed overhead + token count + quadratic attention.
SEQUENCE_COSTS = {n: 64 + n + n * n / 65_536 for n in (512, 1024, 2048, 4096, 8192)}

_PLACEMENT_SCHEMA = (
    "doc_id long, piece long, token_start long, n_tokens long, "
    "sequence_id long, sequence_length long, position long"
)


def pack_sequences(
    doc_lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Pack documents of ``n_tokens`` tokens into sequences whose lengths are the keys of ``costs``.

    Only documents exceeding the maximum sequence length are split, into full-length pieces and a
    remainder. Pieces are hash-partitioned into shards of about ``shard_pieces``, each a
    representative sample of the corpus, and each shard is packed with ``best_fit_decreasing``.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), its token range (``token_start``,
    ``n_tokens``), and its placement (``sequence_id``, ``sequence_length``, ``position``). Every
    token is placed exactly once. A document with a null, zero or negative token count gets one row
    with 0 tokens and no sequence. Length ties are broken by ``doc_id``, so the result does not
    depend on partitioning unless hundreds of rows share an id. Duplicate rows and null ids are
    packed normally, other columns are ignored, and empty input produces empty output.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "sequence lengths must be positive, and there must be at least one"
        )
    costs, max_length = dict(costs), max(costs)
    token_counts = checkpoint_table(
        doc_lengths.selectExpr(
            "bigint(doc_id) AS doc_id", "greatest(bigint(n_tokens), 0) AS total"
        )
    )
    pieces = (
        with_partition_key(token_counts, "doc_id")
        .selectExpr(
            "*",
            f"explode(sequence(0L, greatest(total - 1, 0) DIV {max_length})) AS piece",
        )
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {max_length} AS token_start",
            f"least(total - piece * {max_length}, {max_length}) AS n_tokens",
            "ticket",
        )
    )
    num_shards = max(1, math.ceil(pieces.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        placements = shard.drop_columns("shard").sort_by(sort_keys)
        sizes = [size for size in placements["n_tokens"].to_pylist() if size]
        bin_ids, positions, capacities = (
            np.array(x, np.int64) for x in best_fit_decreasing(sizes, costs)
        )
        null_padding = pa.nulls(len(placements) - len(sizes), pa.int64())
        for name, values in (
            ("sequence_id", bin_ids * num_shards + shard["shard"][0].as_py()),
            ("sequence_length", capacities[bin_ids]),
            ("position", positions),
        ):
            placements = placements.append_column(
                name, pa.concat_arrays([pa.array(values), null_padding])
            )
        return placements

    shard_hash = F.xxhash64("ticket", "piece", "token_start", "n_tokens")
    sharded_pieces = pieces.withColumn(
        "shard", F.pmod(shard_hash, F.lit(num_shards))
    ).drop("ticket")
    return sharded_pieces.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack ``sizes``, which must be sorted in descending order, into variable-capacity bins.

    Each item goes into the open bin, of any capacity, where it leaves the least free space. If none
    fits, a new bin is opened with the capacity that minimizes cost per expected token. The expected
    load assumes more items of the same size, with the gap filled by small items that the open bins
    will not absorb. Finally, each bin is resized to the cheapest capacity that fits its contents.

    Returns each item's bin id, each item's position in its bin, and each bin's capacity.
    """
    ascending_sizes = sizes[::-1]
    prefix_sums = [0, *accumulate(ascending_sizes)]

    def estimate_load(capacity: int, size: int) -> int:
        gap = capacity % size
        filler_tokens = (
            prefix_sums[bisect.bisect_right(ascending_sizes, gap)] - total_free_space
        )
        return min(capacity - gap + min(gap, max(filler_tokens, 0)), remaining_tokens)

    bin_ids, positions, loads = [], [], []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    remaining_tokens, total_free_space = prefix_sums[-1], 0
    for size in sizes:
        index = bisect.bisect_left(free_spaces, size)
        if index < len(free_spaces):
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        else:
            free_space = min(
                (costs[n] / estimate_load(n, size), n) for n in costs if n >= size
            )[1]
            total_free_space += free_space
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens, total_free_space = (
            remaining_tokens - size,
            total_free_space - size,
        )
        if free_space > size:
            if not bins_by_free_space[free_space - size]:
                bisect.insort(free_spaces, free_space - size)
            bins_by_free_space[free_space - size].append(bin_id)
    capacities = [
        min((cost, n) for n, cost in costs.items() if n >= load)[1] for load in loads
    ]
    return bin_ids, positions, capacities
