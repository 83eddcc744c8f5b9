"""Schemas and a reader for the Parquet tables stored at ``<folder>/<name>.parquet``.

Schemas are declared explicitly, so reading a table does not trigger a schema inference job.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from mastermill.model.documents import DOCUMENT
from mastermill.model.staging import STAGE_COLUMNS
from mastermill.model.targets import TARGETS
from mastermill.operators.schemas import (
    lowercase_field_names,
    build_string_schema,
    drop_fields,
)

_FILENAME_FIELD = StructField("filename", StringType())
_ARRIVED_AT_FIELD = StructField("arrived_at", TimestampNTZType())
_FILES_SCHEMA = StructType(
    [_FILENAME_FIELD, _ARRIVED_AT_FIELD, StructField("body", StringType())]
)

SCHEMAS = {
    "landing_files": _FILES_SCHEMA,
    "inbox_files": _FILES_SCHEMA,
    "material_docs": StructType(
        [
            StructField("doc_id", LongType()),
            _FILENAME_FIELD,
            StructField("sent_at", TimestampNTZType()),
            _ARRIVED_AT_FIELD,
            *lowercase_field_names(DOCUMENT),
        ]
    ),
    "material_stage": build_string_schema(STAGE_COLUMNS),
    "stage_csv_files": build_string_schema(["csv_name", "body"]),
    "load_log": StructType(
        [
            StructField("run_id", LongType()),
            _FILENAME_FIELD,
            StructField("started_at", TimestampNTZType()),
            StructField("ended_at", TimestampNTZType()),
        ]
    ),
    "market_rules": build_string_schema(["countrycode", "list_name", "code"]),
    **{target.table: target.schema for target in TARGETS},
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, skip: Collection[str] = ()
) -> DataFrame:
    """Read a table, excluding the dotted field paths in ``skip``.

    Spark prunes unused columns automatically, except for fields of an array nested in another
    array. Use ``skip`` to prune those.
    """
    return spark.read.schema(drop_fields(SCHEMAS[name], skip)).parquet(
        get_table_path(data_dir, name)
    )
