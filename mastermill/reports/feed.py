"""Volume and latency metrics for the document feed."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from mastermill.functions.predicates import is_filled
from mastermill.functions.sql import columns, literal
from mastermill.functions.times import seconds_between
from mastermill.plans.current import filter_valid_keys

# 2^15 HyperLogLog registers give a standard error of 0.6 percent.
SKETCH_PRECISION = 15

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

MONITORED_FIELDS = {
    "material": "materialnumber",
    "brand": "attributes.brandcode",
    "editor": "updated.userid",
}


def build_monthly_sketches(documents: DataFrame) -> DataFrame:
    """Count documents and build a HyperLogLog sketch of material numbers per source and month."""
    sketch = f"hll_sketch_agg(materialnumber, {SKETCH_PRECISION})"
    return (
        filter_valid_keys(documents)
        .groupBy("source", *columns(sent_month="left(CAST(sent_at AS STRING), 7)"))
        .agg(*columns(documents="count(*)", sketch=sketch))
    )


def estimate_distinct_materials(sketches: DataFrame) -> DataFrame:
    """Estimate distinct material counts per source and month, and per source across all months."""
    monthly_keys = ["source", "sent_month"]
    return sketches.groupingSets([monthly_keys, ["source"]], *monthly_keys).agg(
        *columns(
            documents="sum(documents)",
            material_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )


def compute_delay_percentiles(
    documents: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of the send-to-arrival delay per source, in seconds."""
    percentiles_expr = f"array({', '.join(map(str, percentiles))})"
    quantiles_expr = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    delays_expr = (
        f"percentile_approx({seconds_between('sent_at', 'arrived_at')}, {quantiles_expr}, "
        f"{PERCENTILE_ACCURACY})"
    )
    return (
        documents.groupBy("source")
        .agg(*columns(documents="count(*)", delays=delays_expr))
        .selectExpr("*", "posexplode(delays) AS (place, delay_seconds)")
        .selectExpr(
            "source",
            f"{percentiles_expr}[place] AS percentile",
            "documents",
            "delay_seconds",
        )
    )


def find_frequent_values(
    documents: DataFrame, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find materials, brands and editors that occur in at least ``min_support`` of all documents.

    Counts are exact. Partial aggregation reduces each value to one row per task before the shuffle.
    """
    stack_args = ", ".join(
        f"{literal(kind)}, {field}" for kind, field in MONITORED_FIELDS.items()
    )
    return (
        documents.selectExpr(
            f"stack({len(MONITORED_FIELDS)}, {stack_args}) AS (kind, field_value)"
        )
        .filter(is_filled("field_value"))
        .groupBy("kind", "field_value")
        .agg(*columns(count_estimate="count(*)"))
        .withColumn("total_documents", documents.selectExpr("count(*)").scalar())
        .filter(
            f"count_estimate * {min_support.denominator} >= total_documents * {min_support.numerator}"
        )
    )
