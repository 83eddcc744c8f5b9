"""Salted joins that distribute hot keys across tasks, regardless of partition size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastermill.session import get_shuffle_partitions

MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 200


def find_hot_keys(counts_df: DataFrame, key: str) -> DataFrame:
    """Return the most frequent keys by ``count``, with their salt bucket counts as ``salts``.

    The result has at most ``MAX_HOT_KEYS`` rows, so it can be broadcast. Any key excluded by that
    limit accounts for less than ``1 / MAX_HOT_KEYS`` of all rows.
    """
    max_salts = get_shuffle_partitions(counts_df.sparkSession)
    return (
        counts_df.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            key, f"int(least(ceil(count / {ROWS_PER_SALT}), {max_salts})) AS salts"
        )
    )


def join_salted(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_source_col: str,
    hot_keys_df: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join on a non-null ``key`` that may be hot in ``skewed_df`` but is rare in ``lookup_df``.

    Rows with a hot key are salted by the hash of ``salt_source_col``, and the matching lookup rows
    are replicated for each salt. ``hot_keys_df`` is the output of ``find_hot_keys``; if omitted,
    it is computed from ``skewed_df``.
    """
    hot_keys_df = F.broadcast(
        find_hot_keys(skewed_df.groupBy(key).count(), key)
        if hot_keys_df is None
        else hot_keys_df
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys_df, key, "left")
            .withColumn("salt", F.expr(salt_expr))
            .drop("salts")
        )

    salted_df = add_salt(
        skewed_df, f"pmod(hash({salt_source_col}), coalesce(salts, 1))"
    )
    replicated_df = add_salt(lookup_df, "explode(sequence(0, coalesce(salts, 1) - 1))")
    return salted_df.join(replicated_df, [key, "salt"], how).drop("salt")
