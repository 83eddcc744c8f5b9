"""DataFrame utilities shared by multiple operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastermill.operators.salting import find_hot_keys
from mastermill.session import default_settings
from mastermill.sources.scratch import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MIN_SPLIT_BYTES = 4 << 20


def checkpoint_table(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage to truncate lineage and clean up shuffle files."""
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with default_settings(rows.sparkSession, settings):
        return materialize(rows, parent)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` if the input is too small for its scan to use every core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return rows.repartition(cores) if size_bytes < cores * MIN_SPLIT_BYTES else rows


def with_partition_key(rows: DataFrame, id_col: str) -> DataFrame:
    """Add a partition key column, ``ticket``, that is stable across retries.

    Uses ``id_col`` unless one of its values, including null, is a hot key. In that case, unique
    IDs are generated and checkpointed so that they do not change on recomputation.
    """
    keyed_df = rows.withColumn("ticket", F.col(id_col))
    if find_hot_keys(keyed_df.groupBy("ticket").count(), "ticket").isEmpty():
        return keyed_df
    return checkpoint_table(rows.withColumn("ticket", F.monotonically_increasing_id()))


def nest_passthrough_columns(docs_df: DataFrame) -> DataFrame:
    """Select ``text`` and nest all other columns in a ``rest`` struct to avoid name collisions."""
    passthrough = F.struct("*").withField("text", F.lit(None).cast("string"))
    return docs_df.select(
        F.col("text").cast("string").alias("text"), passthrough.alias("rest")
    )


def restore_passthrough_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Unnest the columns nested by ``nest_passthrough_columns``.

    Each entry in ``results`` replaces the column of the same name, or is appended if it is new.
    """
    restored_cols = [
        results.pop(name.lower(), F.col("rest")[name]).alias(name)
        for name in rows.schema["rest"].dataType.names
    ]
    return rows.select(
        *restored_cols, *(result.alias(name) for name, result in results.items())
    )
