"""An exact Jaccard similarity join that uses prefix filtering to avoid comparing all pairs.

Tokens are sorted by ascending frequency. Two sufficiently similar sets must share two tokens in
their prefixes (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012), so only sets with
such a pair in common are compared, and frequent tokens alone generate no candidates.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from mastermill.functions.sql import columns
from mastermill.operators.joins import join_on_key, join_summary, disable_broadcast
from mastermill.sources.scratch import materialize, temporary_folder

# Larger sets produce too many token pairs, so they are matched on single rare tokens instead.
MAX_SIZE_FOR_PAIRS = 24
TILE_ROWS = 500

_SIDE_FILTERS = {"left": "is_left", "right": "NOT is_left"}


def find_similar_sets(
    sets_df: DataFrame, block: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Find all left-right pairs within a block with Jaccard similarity of at least ``threshold``.

    ``sets_df`` has the blocking key columns ``block``, a boolean ``is_left`` and ``tokens``, a
    sorted array without duplicates. Identical sets are compared only once. Returns the ``block``
    columns, ``left_tokens``, ``right_tokens`` and ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    with temporary_folder(sets_df.sparkSession) as temp_dir:
        ranked_df = materialize(sort_tokens_by_frequency(sets_df, block), temp_dir)
        pairs_df = generate_candidate_pairs(ranked_df, block, threshold).distinct()
        for side in ("left", "right"):
            tokens_df = ranked_df.selectExpr(
                f"id AS {side}_id", f"sort_array(tokens) AS {side}_tokens"
            )
            pairs_df = pairs_df.join(disable_broadcast(tokens_df), f"{side}_id")
        return materialize(
            pairs_df.selectExpr(
                "*", "size(array_intersect(left_tokens, right_tokens)) AS shared"
            )
            .selectExpr(
                "*", "size(left_tokens) + size(right_tokens) - shared AS either"
            )
            .filter(
                f"shared * {threshold.denominator}L >= either * {threshold.numerator}L"
            )
            .selectExpr(
                *block, "left_tokens", "right_tokens", "shared / either AS similarity"
            )
        )


def generate_candidate_pairs(
    ranked_df: DataFrame, block: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return the id pairs of sets that share a signature and pass the positional filter.

    Only ids and counts are shuffled, not token arrays. The join for a frequent signature is split
    into a grid of tiles to limit skew.
    """
    signatures_df = ranked_df.selectExpr(
        *block,
        "is_left",
        "id",
        "size(tokens) AS size",
        f"inline({_signatures_expr(threshold)})",
    )
    key = [*block, "signature"]
    bucket_counts = {
        side: f"int(ceil(count_if({predicate}) / {TILE_ROWS}))"
        for side, predicate in _SIDE_FILTERS.items()
    }
    grids_df = signatures_df.groupBy(*key).agg(
        *columns(left_cuts=bucket_counts["left"], right_cuts=bucket_counts["right"])
    )
    signatures_df = join_on_key(
        signatures_df,
        disable_broadcast(grids_df.filter("least(left_cuts, right_cuts) > 0")),
        key,
    )
    left, right = (
        signatures_df.filter(_SIDE_FILTERS[side]).selectExpr(
            *key,
            *(f"{column} AS {side}_{column}" for column in ("id", "size", "reach")),
            f"pmod(hash(id), {side}_cuts) AS {side}_cut",
            f"explode(sequence(0, {other_side}_cuts - 1)) AS {other_side}_cut",
        )
        for side, other_side in (("left", "right"), ("right", "left"))
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    return (
        left.join(disable_broadcast(right), [*key, "left_cut", "right_cut"])
        .filter(
            f"least(left_reach, right_reach) * {numerator + denominator}L"
            f" >= (left_size + right_size) * {numerator}L"
        )
        .select(*block, "left_id", "right_id")
    )


def sort_tokens_by_frequency(sets_df: DataFrame, block: Sequence[str]) -> DataFrame:
    """Deduplicate the sets, sort their tokens by ascending frequency and add a hash as ``id``."""
    tokens_df = (
        sets_df.select(*block, "is_left", "tokens")
        .distinct()
        .selectExpr(
            *block,
            "is_left",
            "substr(unhex(sha2(to_json(struct(*)), 256)), 1, 16) AS id",
            "explode(tokens) AS token",
        )
    )
    frequencies_df = tokens_df.groupBy(*block, "token").agg(
        *columns(frequency="count(*)")
    )
    return (
        join_summary(tokens_df, disable_broadcast(frequencies_df), [*block, "token"])
        .groupBy(*block, "is_left", "id")
        .agg(
            *columns(tokens="sort_array(collect_list(struct(frequency, token))).token")
        )
    )


def _signatures_expr(threshold: Fraction) -> str:
    """Build SQL for a set's prefix signatures: hashes of token pairs and single tokens.

    Similar sets must share at least one signature. ``reach`` is the upper bound on their overlap,
    assuming that the signature contains their first shared tokens.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_overlap = f"CAST((size(tokens) * {numerator}L + {denominator - 1}) DIV {denominator} AS INT)"
    max_unmatched = f"size(tokens) - {min_overlap}"
    token_signature = (
        "struct(xxhash64(token) AS signature, size(tokens) - place AS reach)"
    )
    pair_signature = "struct(xxhash64(first, second) AS signature, size(tokens) - place + 1 AS reach)"
    token_signatures = f"transform(slice(tokens, 1, {max_unmatched} + 1), (token, place) -> {token_signature})"
    pair_signatures = (
        f"flatten(transform(slice(tokens, 1, {max_unmatched} + 2), (second, place) -> "
        f"transform(slice(tokens, 1, place), first -> {pair_signature})))"
    )
    return (
        f"concat(IF({min_overlap} BETWEEN 1 AND {MAX_SIZE_FOR_PAIRS}, {pair_signatures}, array()), "
        f"IF({min_overlap} = 1 OR size(tokens) > {MAX_SIZE_FOR_PAIRS}, {token_signatures}, array()))"
    )
