"""Helpers for increasing parallelism and cluster utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a freshly scanned table to the default parallelism if it has fewer partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        for future in [pool.submit(action) for action in actions]:
            future.result()
