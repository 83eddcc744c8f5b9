"""Spark session setup and configuration tuned for mastermill jobs."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # The JVM does not JIT-compile methods over 8,000 bytes. Whole-stage codegen exceeds that limit
    # for wide rows, and then runs several times slower than separate operators.
    "spark.sql.codegen.maxFields": "40",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

SESSION_SETTINGS = {
    **JOB_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Spark's size limit for a runtime Bloom filter, 8 MB. At two bits per key, the filter still drops
# 60% of unmatched rows; at 16 bits per key, it drops nearly all of them.
MAX_FILTER_BITS = 1 << 26
MAX_FILTER_KEYS = MAX_FILTER_BITS // 2


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("mastermill")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that adaptive query execution will not resize.

    There is at least one partition per core. Spark's default of 200 applies only on a cluster.
    """
    fallback = "1" if is_local_mode(spark) else "200"
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", fallback))
    return max(configured, spark.sparkContext.defaultParallelism)


def get_runtime_filter_settings(num_keys: int) -> dict[str, str]:
    """Return settings that force a runtime Bloom filter when joining a table of ``num_keys`` rows.

    Unmatched rows on the other side are dropped at the scan instead of being shuffled, and neither
    side is broadcast. By default, Spark only applies the filter between a table under 10 MB and
    one over 10 GB, regardless of row width.
    """
    num_keys = max(num_keys, 1)
    limits = {
        "applicationSideScanSizeThreshold": 0,
        "creationSideThreshold": sys.maxsize,
        "expectedNumItems": num_keys,
        "maxNumItems": num_keys,
        "numBits": min(16 * num_keys, MAX_FILTER_BITS),
    }
    prefix = "spark.sql.optimizer.runtime.bloomFilter"
    settings = {f"{prefix}.{name}": str(value) for name, value in limits.items()}
    return settings | {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the ``with`` block, without overriding any that are already set."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in unset_keys:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
