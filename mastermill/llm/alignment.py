"""Order-preserving alignment of two sequences of arbitrary length."""

from bisect import bisect_left
from collections.abc import Iterable, Sequence

import numpy as np

Pairs = list[tuple[int, int]]


def max_weight_alignment(
    weights: Iterable[Sequence[int]], num_cols: int
) -> tuple[int, Pairs]:
    """Return the maximum sum of ``weights[i][j]`` over order-preserving pairs, and those pairs.

    A weight of 0 excludes a pair, and ties go to the earliest match. The dynamic programming table
    is computed row by row, storing only two bits per cell for the traceback.
    """
    best_scores = np.zeros(num_cols + 1, np.int64)
    traceback_bits = []
    for row in weights:
        match_scores = best_scores[:-1] + row
        row_scores = best_scores.copy()
        np.maximum.accumulate(
            np.maximum(match_scores, best_scores[1:]), out=row_scores[1:]
        )
        is_match = match_scores > np.maximum(best_scores[1:], row_scores[:-1])
        traceback_bits.append(
            np.packbits([row_scores[1:] > best_scores[1:], is_match], axis=1)
        )
        best_scores = row_scores
    pairs, end = [], num_cols
    for i in reversed(range(len(traceback_bits))):
        is_better, is_match = np.unpackbits(traceback_bits[i], axis=1)
        if end and is_better[end - 1]:
            end = int(is_match[:end].nonzero()[0][-1])
            pairs.append((i, end))
    return int(best_scores[-1]), pairs[::-1]


def longest_increasing_subsequence(pairs: Pairs) -> Pairs:
    """Return the longest subsequence of ``pairs`` whose second elements strictly increase.

    ``pairs`` must already be in ascending order by first element.
    """
    tails, tail_nodes = [], [None]
    for pair in pairs:
        length = bisect_left(tails, pair[1])
        tails[length : length + 1] = [pair[1]]
        tail_nodes[length + 1 : length + 2] = [(pair, tail_nodes[length])]
    subsequence, node = [], tail_nodes[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
