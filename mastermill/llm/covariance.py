"""Minimum covariance determinant (MCD) estimation per cohort, using DataFrame operations.

Implements the concentration algorithm of Rousseeuw and Van Driessen (1999) with a single
deterministic initialization and standard reweighting. Each step is one pre-aggregated pass over
the points of all cohorts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastermill.llm.frames import checkpoint_table
from mastermill.operators.salting import join_salted

SHELLS_PER_DOUBLING = 8
REWEIGHTING_QUANTILE = 0.975
LOG_DETERMINANT_TOLERANCE = 0.05
NORMAL_INTERQUARTILE_RANGE = 1.349


def chi_square_cdf(x: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + n for n in range(500))
    return sum(
        math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1)) for a in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``center`` under ``precision``."""
    deltas = [f"(x[{i}] - center[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}] * {deltas[i]} * {deltas[j]}"
        for i in range(dimensions)
        for j in range(i + 1)
    )
    return F.expr(f"greatest({' + '.join(terms)}, 0D)")


def fit_mcd(
    points_df: DataFrame,
    std_floors: Sequence[float],
    hot_keys_df: DataFrame,
    scratch_dir: str,
    max_steps: int = 10,
) -> DataFrame:
    """Fit a robust ``center`` and row-major ``precision`` to the ``x`` arrays of each ``cohort``.

    Starting from a per-axis estimate, each step refits on the half of a cohort nearest under its
    current model, until all determinants converge. ``std_floors`` are standard deviations whose
    squares are added to the diagonal, keeping the matrix invertible when most points are identical.
    Points need an ``id`` column, which is used to salt the skewed cohorts in ``hot_keys_df``.
    """
    dimensions = len(std_floors)

    def with_distance(models_df: DataFrame) -> DataFrame:
        joined_df = join_salted(points_df, models_df, "cohort", "id", hot_keys_df)
        return joined_df.withColumn("distance", squared_distance(dimensions))

    models_df = checkpoint_table(_initial_estimate(points_df, std_floors), scratch_dir)
    for _ in range(max_steps):
        half_moments_df = _nearest_half_moments(with_distance(models_df), dimensions)
        models_df = checkpoint_table(
            _estimate_from_moments(half_moments_df, std_floors, 0.5), scratch_dir
        )
        if models_df.filter(
            f"abs(log_det - last_log_det) > {LOG_DETERMINANT_TOLERANCE}"
        ).isEmpty():
            break
    cutoff = chi_square_quantile(REWEIGHTING_QUANTILE, dimensions)
    inliers_df = with_distance(models_df).filter(F.col("distance") <= cutoff)
    moments_df = _sum_moments(inliers_df, ["cohort"], dimensions)
    return checkpoint_table(
        _estimate_from_moments(moments_df, std_floors, REWEIGHTING_QUANTILE),
        scratch_dir,
    )


def _moment_exprs(dimensions: int) -> dict[str, str]:
    """Return the SQL expressions to sum for means and covariances, keyed by column name."""
    products = {
        f"s{i}_{j}": f"x[{i}] * x[{j}]" for i in range(dimensions) for j in range(i + 1)
    }
    return {"n": "1D", **{f"s{i}": f"x[{i}]" for i in range(dimensions)}, **products}


def _sum_moments(points_df: DataFrame, keys: list[str], dimensions: int) -> DataFrame:
    sums = (
        F.expr(f"sum({term}) AS {name}")
        for name, term in _moment_exprs(dimensions).items()
    )
    return points_df.groupBy(*keys).agg(F.max("log_det").alias("last_log_det"), *sums)


def _nearest_half_moments(points_df: DataFrame, dimensions: int) -> DataFrame:
    """Sum the moments of the nearest ``(n + dimensions + 1) / 2`` points of each cohort.

    To avoid sorting a cohort, moments are aggregated into at most a few hundred narrow distance
    buckets (``shell``). The bucket on the boundary gets a fractional weight.
    """
    bucket = F.expr(f"floor(log2(distance + 1e-6) * {SHELLS_PER_DOUBLING})")
    buckets_df = _sum_moments(
        points_df.withColumn("shell", bucket), ["cohort", "shell"], dimensions
    )
    support_size = f"(sum(n) OVER (PARTITION BY cohort) + {dimensions + 1}) / 2"
    preceding_count = "sum(n) OVER (PARTITION BY cohort ORDER BY shell) - n"
    weighted_df = buckets_df.selectExpr(
        "*",
        f"greatest(0, least(1, ({support_size} - ({preceding_count})) / n)) AS share",
    )
    sums = (
        F.expr(f"sum(share * {name}) AS {name}") for name in _moment_exprs(dimensions)
    )
    return weighted_df.groupBy("cohort").agg(
        F.max("last_log_det").alias("last_log_det"), *sums
    )


def _initial_estimate(points_df: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Estimate per-axis location and scale from the shortest interval covering half a cohort."""
    axes = range(len(std_floors))
    grid = ", ".join(f"{step / 20}D" for step in range(21))
    quantiles = (
        F.expr(f"percentile_approx(x[{i}], array({grid}), 1000) AS q{i}") for i in axes
    )
    shortest_halves = (
        f"array_min(transform(sequence(0, 10), at -> "
        f"struct(q{i}[at + 10] - q{i}[at] AS width, q{i}[at + 5] AS middle))) AS half{i}"
        for i in axes
    )
    scatter = [
        f"pow(half{i}.width / {NORMAL_INTERQUARTILE_RANGE}, 2)" if i == j else "0D"
        for i in axes
        for j in axes
    ]
    stats_df = points_df.groupBy("cohort").agg(*quantiles)
    stats_df = stats_df.selectExpr(
        "cohort", "double('inf') AS last_log_det", *shortest_halves
    )
    return _build_model(
        stats_df, [f"half{i}.middle" for i in axes], scatter, std_floors
    )


def _estimate_from_moments(
    moments_df: DataFrame, std_floors: Sequence[float], coverage: float
) -> DataFrame:
    """Estimate models from the moments of the central ``coverage`` fraction of each cohort.

    A consistency factor scales the covariance up to that of the full cohort.
    """
    axes = range(len(std_floors))
    consistency_factor = coverage / chi_square_cdf(
        chi_square_quantile(coverage, len(axes)), len(axes) + 2
    )
    scatter = [
        f"{consistency_factor}D * (s{max(i, j)}_{min(i, j)} / n - s{i} * s{j} / (n * n))"
        for i in axes
        for j in axes
    ]
    return _build_model(moments_df, [f"s{i} / n" for i in axes], scatter, std_floors)


def _build_model(
    df: DataFrame, center: list[str], scatter: list[str], std_floors: Sequence[float]
) -> DataFrame:
    """Regularize ``scatter`` with ``std_floors`` and invert it by Gauss-Jordan elimination."""
    size = len(std_floors)
    ridge = {i * (size + 1): floor**2 for i, floor in enumerate(std_floors)}
    matrix = ", ".join(f"{cell} + {ridge.get(i, 0)}D" for i, cell in enumerate(scatter))
    row = f"int(at / {size})"
    column = f"at % {size}"
    pivot = f"state.m[k * {size + 1}]"
    inverse_expr = f"""
        aggregate(
            sequence(0, {size - 1}),
            named_struct('m', array({matrix}), 'log_det', 0D),
            (state, k) -> named_struct(
                'm', transform(state.m, (cell, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / cell
                    WHEN {row} = k THEN cell / {pivot}
                    WHEN {column} = k THEN -cell / {pivot}
                    ELSE cell
                        - state.m[{row} * {size} + k] * state.m[k * {size} + {column}] / {pivot}
                END),
                'log_det', state.log_det + ln({pivot})
            )
        )"""
    return df.selectExpr(
        "cohort",
        "last_log_det",
        f"array({', '.join(center)}) AS center",
        f"{inverse_expr} AS inverted",
    ).selectExpr(
        "cohort",
        "center",
        "inverted.m AS precision",
        "inverted.log_det",
        "last_log_det",
    )
