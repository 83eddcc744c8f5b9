"""Working space in the shared folder named by ``spark.checkpoint.dir``.

Intermediate results are written there rather than cached, so they outlive any executor.
"""

import tempfile
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from mastermill.session import JOB_SETTINGS, default_settings, is_local_mode
from mastermill.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_default_parent: ContextVar[str | None] = ContextVar("default_parent", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="mastermill-")).as_uri())
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for output that must persist after the call."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a subfolder of the shared folder that is deleted when the ``with`` block exits."""
    parent = get_shared_folder(spark)
    return FileSystem(spark, parent).temporary_folder(parent)


def materialize(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet once, under ``parent`` if given, and read them back."""
    spark = rows.sparkSession
    path = f"{parent or _default_parent.get() or get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
    with default_settings(spark, JOB_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def keeping_only_its_result(
    report: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate ``report`` to materialize its result and delete its intermediate tables."""

    @wraps(report)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        with temporary_folder(rows.sparkSession) as scratch_folder:
            token = _default_parent.set(scratch_folder)
            try:
                result_df = report(rows, *args, **kwargs)
            finally:
                _default_parent.reset(token)
            return materialize(result_df)

    return wrapper
