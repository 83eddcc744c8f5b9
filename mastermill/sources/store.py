"""A versioned table store with atomic multi-table commits.

Spark writes every table version to a new folder. A commit then adds one small numbered
manifest that lists the folders of all tables. Readers only follow manifests, so partial writes
from a failed job are never visible, and no folder is ever overwritten or deleted.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mastermill.operators.projection import create_empty_df
from mastermill.sources.filesystem import FileSystem
from mastermill.sources.formats import FORMATS, PARQUET, FileFormat

logger = logging.getLogger(__name__)

# Spark's placeholder for a null or empty value in partition folder names.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_COLUMN = "table_part"


class ConcurrentCommitError(RuntimeError):
    """Another job committed first. None of this commit's changes are visible; retry the job."""


@dataclass(frozen=True)
class StoredTable:
    """A table's format, JSON schema and folders. Folders are keyed by partition or by an id."""

    file_format: str
    schema: str
    folders: dict[str, str]

    def read(self, spark: SparkSession, only: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or just the partitions listed in ``only``."""
        file_format = FORMATS[self.file_format]
        schema = StructType.fromJson(json.loads(self.schema))
        folder_keys = self.folders if only is None else only
        folders = [self.folders[key] for key in folder_keys if key in self.folders]
        if not folders:
            return create_empty_df(spark, schema)
        return spark.read.load(
            folders, file_format.name, schema, **file_format.read_options
        )


@dataclass
class Snapshot:
    """One version of a store.

    In addition to the tables, ``artifacts`` holds the folders of outputs such as saved models, and
    ``progress`` holds the id of the last batch that each stream has applied.
    """

    spark: SparkSession
    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    artifacts: dict[str, str] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, if_absent: StructType | None = None) -> DataFrame:
        """Read table ``name``. Given an ``if_absent`` schema, a missing table is read as empty."""
        if name not in self and if_absent is not None:
            return create_empty_df(self.spark, if_absent)
        return self.tables[name].read(self.spark)

    def folders(self, name: str) -> list[str]:
        """Return the data folders of table ``name``, or an empty list if it does not exist."""
        return list(self.tables[name].folders.values()) if name in self else []

    def size(self, name: str) -> int:
        """Return the size of table ``name`` in bytes."""
        return sum(
            FileSystem(self.spark, folder).size(folder) for folder in self.folders(name)
        )


class Commit(Snapshot):
    """An uncommitted snapshot with read-your-writes semantics.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot, root: str) -> None:
        metadata = (
            dict(mapping) for mapping in (base.tables, base.artifacts, base.progress)
        )
        super().__init__(base.spark, base.version + 1, *metadata)
        self._root = root
        self.steps: list[dict[str, str]] = []

    def replace(
        self, name: str, df: DataFrame, file_format: FileFormat = PARQUET
    ) -> DataFrame:
        """Replace the contents of a table with ``df`` and return the written rows."""
        folders = {uuid.uuid4().hex: self._write(name, df, file_format)}
        self.tables[name] = StoredTable(file_format.name, df.schema.json(), folders)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a Parquet table and return only the newly written rows."""
        existing_folders = self.tables[name].folders if name in self else {}
        appended_df = self.replace(name, df)
        self.tables[name].folders.update(existing_folders)
        return appended_df

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_expr: str,
        only: Iterable[str] | None = None,
        file_format: FileFormat = PARQUET,
    ) -> None:
        """Write ``df`` partitioned by the string-valued SQL expression ``partition_expr``.

        If ``only`` is given, just those partitions are replaced, or emptied if ``df`` has no rows
        for them. Otherwise the whole table is replaced.
        """
        folders = {}
        if only is not None and name in self:
            replaced = set(only)
            folders = {
                v: path
                for v, path in self.tables[name].folders.items()
                if v not in replaced
            }
        # Without this shuffle, every task would write a small file to every partition folder.
        rebalanced_df = df.selectExpr(
            "*", f"{partition_expr} AS {_PARTITION_COLUMN}"
        ).hint("rebalance", _PARTITION_COLUMN)
        folders |= self._write_parts(name, rebalanced_df, file_format)
        self.tables[name] = StoredTable(file_format.name, df.schema.json(), folders)

    def replace_several(
        self,
        df: DataFrame,
        table_expr: str,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Replace the Parquet tables in ``columns_by_table`` in a single pass over ``df``.

        ``table_expr`` gives each row's target table. Each table exposes only its listed columns.
        """
        routed_df = df.selectExpr("*", f"{table_expr} AS {_PARTITION_COLUMN}")
        table_folders = self._write_parts(
            next(iter(columns_by_table)), routed_df, PARQUET
        )
        for name, columns in columns_by_table.items():
            folders = {name: table_folders[name]} if name in table_folders else {}
            self.tables[name] = StoredTable(
                PARQUET.name, df.select(*columns).schema.json(), folders
            )

    def ensure(self, name: str, schema: StructType) -> None:
        """Create an empty Parquet table if the table does not exist."""
        self.tables.setdefault(name, StoredTable(PARQUET.name, schema.json(), {}))

    def adopt(self, name: str, schema: StructType, location: str) -> None:
        """Register existing Parquet data as the contents of a table without copying it."""
        folders = {
            uuid.uuid4().hex: FileSystem(self.spark, location).qualified(location)
        }
        self.tables[name] = StoredTable(PARQUET.name, schema.json(), folders)

    def reserve_folder(self, name: str) -> str:
        """Register and return a new path where the caller can save the artifact ``name``."""
        self.artifacts[name] = self._new_folder(name)
        return self.artifacts[name]

    def drop(self, name: str) -> None:
        """Drop a table from this and later snapshots. Earlier snapshots are unaffected."""
        self.tables.pop(name, None)

    @contextmanager
    def timed(self, step: str) -> Iterator[None]:
        """Log the start and end times of a step and record them in the manifest."""
        started_at = _utc_now_iso()
        logger.info("%s started at %s", step, started_at)
        yield
        ended_at = _utc_now_iso()
        logger.info("%s ended at %s", step, ended_at)
        self.steps.append(
            {"step": step, "started_at": started_at, "ended_at": ended_at}
        )

    def _new_folder(self, name: str) -> str:
        return f"{self._root}/data/{name}/v{self.version}-{uuid.uuid4().hex}"

    def _write_parts(
        self, name: str, df: DataFrame, file_format: FileFormat
    ) -> dict[str, str]:
        parent = self._write(name, df, file_format, _PARTITION_COLUMN)
        folders = {}
        for folder in FileSystem(self.spark, parent).names_in(parent):
            if folder.startswith(f"{_PARTITION_COLUMN}="):
                value = unquote(folder.removeprefix(f"{_PARTITION_COLUMN}="))
                folders["" if value == _DEFAULT_PARTITION else value] = (
                    f"{parent}/{folder}"
                )
        return folders

    def _write(
        self, name: str, df: DataFrame, file_format: FileFormat, *partition_cols: str
    ) -> str:
        folder = self._new_folder(name)
        with self.timed(f"write {name}"):
            writer = df.write.format(file_format.name).options(
                **file_format.write_options
            )
            writer.partitionBy(*partition_cols).save(folder)
        return folder


class TableStore:
    """A store of versioned tables under ``root``.

    A concurrent write is detected when the manifest for its version already exists. That check is
    atomic on HDFS; on other file systems, run one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the latest committed snapshot, or the snapshot at ``version`` if given."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self.spark)
        manifest = json.loads(self._files.read_text(self._manifest(version)))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(
            self.spark, version, tables, manifest["artifacts"], manifest["progress"]
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's committed rows. Use ``snapshot`` for consistent reads across tables."""
        return self.snapshot().read(name)

    @contextmanager
    def commit(self, job: str) -> Iterator[Commit]:
        """Commit everything written in the ``with`` block, unless it raises or changes nothing."""
        base = self.snapshot()
        commit = Commit(base, self.root)
        with commit.timed(job):
            yield commit
        metadata = _serialize_snapshot(commit)
        if metadata == _serialize_snapshot(base):
            return
        manifest = {
            "version": commit.version,
            "job": job,
            "steps": commit.steps,
            **metadata,
        }
        try:
            self._files.create_text(
                self._manifest(commit.version), json.dumps(manifest)
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"version {commit.version} of {self.root}"
            ) from exc

    def run_log(self) -> DataFrame:
        """Return the UTC start and end times of every committed job and of its table writes."""
        step_fields = "step: STRING, started_at: TIMESTAMP_NTZ, ended_at: TIMESTAMP_NTZ"
        self._files.make_folder(f"{self.root}/commits")
        manifests_df = self.spark.read.json(
            f"{self.root}/commits",
            schema=f"version BIGINT, job STRING, steps ARRAY<STRUCT<{step_fields}>>",
            pathGlobFilter="*.json",
        )
        return manifests_df.selectExpr("version", "job", "inline(steps)")

    def _manifest(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions have no gaps, so no listing is needed."""
        latest, step = 0, 1
        while step:
            if self._files.exists(self._manifest(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def _serialize_snapshot(snapshot: Snapshot) -> dict[str, dict]:
    tables = {name: asdict(table) for name, table in snapshot.tables.items()}
    return {
        "tables": tables,
        "artifacts": snapshot.artifacts,
        "progress": snapshot.progress,
    }


def _utc_now_iso() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="milliseconds")
