"""Distributed listing, reading and writing of folders of small files.

A file is identified by its ``filename``: its path relative to the folder, in any format. Jobs take
``files`` either as a listing, with a ``path``, or as an archive table, with a ``body``. They filter
by name with ordinary joins and call ``with_bodies`` last, so only the selected files are read.

Functions that run on executors are nested so that they are serialized with the job.
"""

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from mastermill.functions.sql import literal
from mastermill.session import default_settings, get_shuffle_partitions
from mastermill.sources.filesystem import FileSystem

BATCH_BYTES = 1 << 20
BATCH_NAMES = 10_000

# Where ``restore_folder`` writes temporary files and stores files whose names are not valid paths.
_INTERNAL_SUBFOLDER = ".mastermill"
_INVALID_NAME_PATTERN = rb"(?:\A|/)(?:\.{0,2}|\.mastermill|[^/]{256,})(?:/|\Z)|\x00"

# Spark's file source reliably detects non-empty files whose names match this pattern.
_WATCHABLE_NAME_PATTERN = literal(r"\A(?:[A-Za-z0-9][\w .()-]*+(?<!_)/?)++\z")
_IS_WATCHABLE = f"size > 0 AND filename RLIKE {_WATCHABLE_NAME_PATTERN}"

_LISTING_SCHEMA = pa.schema(
    {"filename": pa.string(), "size": pa.int64(), "path": pa.string()}
)
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ``filename``, ``size`` and ``path`` of all files under ``folder``, even hidden ones.

    One task lists the top level, then its files and subfolders are repartitioned by name.
    ``folder`` may also be the path of a single file.
    """
    root = FileSystem(spark, folder).qualified(folder)
    resolve = _make_path_resolver()

    def scan_local_dir(
        parent: str, recursive: bool
    ) -> Iterator[tuple[str, int | None]]:
        with os.scandir(parent) as entries:
            for entry in entries:
                if entry.is_dir():
                    yield entry.path, None
                    if recursive:
                        yield from scan_local_dir(entry.path, recursive)
                elif entry.is_file():
                    # A producer may rename its temporary file while the folder is being listed.
                    with suppress(FileNotFoundError):
                        yield entry.path, entry.stat().st_size

    def scan_dir(
        filesystem: arrow_fs.FileSystem, parent: str, recursive: bool
    ) -> Iterator[tuple[str, int | None]]:
        # Arrow loads the whole listing into memory, but a mounted folder can be scanned lazily.
        if isinstance(filesystem, arrow_fs.LocalFileSystem):
            return scan_local_dir(parent, recursive)
        entries = filesystem.get_file_info(
            arrow_fs.FileSelector(parent, recursive=recursive)
        )
        return (
            (entry.path, entry.size if entry.is_file else None) for entry in entries
        )

    def iter_entries(subfolder: str) -> Iterator[dict]:
        filesystem, base_path = resolve(root)
        if not subfolder and (root_info := filesystem.get_file_info(base_path)).is_file:
            yield {
                "filename": root_info.base_name,
                "size": root_info.size,
                "path": root,
            }
            return
        for path, size in scan_dir(
            filesystem, f"{base_path}/{subfolder}".rstrip("/"), subfolder != ""
        ):
            name = path[len(base_path) + 1 :]
            if subfolder != _INTERNAL_SUBFOLDER:
                yield {"filename": name, "size": size, "path": f"{root}/{name}"}
            elif name.endswith(".name"):
                with filesystem.open_input_file(path) as source:
                    hashed_path = f"{root}/{name.removesuffix('.name')}"
                    yield {
                        "filename": source.read().decode(),
                        "size": 0,
                        "path": hashed_path,
                    }

    def iter_entry_batches(subfolder: str) -> Iterator[pa.RecordBatch]:
        entries = iter_entries(subfolder)
        while chunk := list(islice(entries, BATCH_NAMES)):
            yield pa.RecordBatch.from_pylist(chunk, _LISTING_SCHEMA)

    def list_top_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch for _ in batches for batch in iter_entry_batches(""))

    def expand_subfolders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            for subfolder in (
                batch["filename"].filter(batch["size"].is_null()).to_pylist()
            ):
                yield from iter_entry_batches(subfolder)

    schema = from_arrow_schema(_LISTING_SCHEMA)
    top_level_df = spark.range(0, 1, 1, 1).mapInArrow(list_top_level, schema)
    repartitioned_df = top_level_df.repartition(
        get_shuffle_partitions(spark), "filename"
    )
    return repartitioned_df.mapInArrow(expand_subfolders, schema).where(
        "size IS NOT NULL"
    )


def with_bodies(files: DataFrame) -> DataFrame:
    """Add ``body`` if missing. The listing is repartitioned and tasks read one file at a time."""
    if "body" in files.columns:
        return files
    resolve = _make_path_resolver()

    def read_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), start=1):
                filesystem, file_path = resolve(path)
                with filesystem.open_input_file(file_path) as source:
                    bodies.append(source.read())
                buffered_bytes += len(bodies[-1])
                if buffered_bytes >= BATCH_BYTES or end == len(batch):
                    yield batch[end - len(bodies) : end].append_column(
                        "body", pa.array(bodies)
                    )
                    bodies, buffered_bytes = [], 0

    listing_df = files.repartition(
        get_shuffle_partitions(files.sparkSession), "filename"
    )
    bodies_df = listing_df.mapInArrow(
        read_bodies, listing_df.selectExpr("*", "binary(NULL) AS body").schema
    )
    return bodies_df.selectExpr("* EXCEPT (size, path, body)", "string(body) AS body")


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``filename`` and ``body`` of every file under ``folder``."""
    return with_bodies(list_folder(spark, folder))


def watch_folder(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream a listing of incoming ``.json`` files, except those in ``list_unwatched_files``."""
    root = FileSystem(spark, folder).qualified(folder)
    stream_df = _create_small_file_session(spark).readStream.load(
        root,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter="*.json",
        maxFilesPerTrigger=files_per_batch,
        # Copy tools preserve modification times, so a newly arrived file may look years old.
        maxFileAge="36500d",
    )
    listing_df = stream_df.selectExpr(
        f"substr(path, {len(root) + 2}) AS filename", "length AS size", "path"
    )
    view_name = f"files_{uuid.uuid4().hex}"
    listing_df.where(_IS_WATCHABLE).createGlobalTempView(view_name)
    try:
        return spark.table(f"global_temp.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def list_unwatched_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``.json`` files that are empty or have hidden or unusual names."""
    return list_folder(spark, folder).where(
        f"endswith(filename, '.json') AND NOT ({_IS_WATCHABLE})"
    )


def restore_folder(files: DataFrame, folder: str) -> None:
    """Write each row of an archive table to a file with its original name, from the executors.

    A file is visible only once complete, so task retries are safe. If its name would escape the
    folder or is invalid there, it is stored under a hash of the name, with a ``.name`` sidecar file.
    """
    hadoop_fs = FileSystem(files.sparkSession, folder)
    hadoop_fs.make_folder(f"{folder}/{_INTERNAL_SUBFOLDER}")
    root = hadoop_fs.qualified(folder)
    resolve = _make_path_resolver()

    def write_file(name: str, content: bytes | pa.Buffer) -> None:
        filesystem, base_path = resolve(root)
        temp_path = f"{base_path}/{_INTERNAL_SUBFOLDER}/{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        if "/" in name:
            filesystem.create_dir(f"{base_path}/{name.rpartition('/')[0]}")
        filesystem.move(temp_path, f"{base_path}/{name}")

    def restore_file(name: str, body: pa.Buffer) -> None:
        if not re.search(_INVALID_NAME_PATTERN, name.encode()):
            with suppress(IsADirectoryError, NotADirectoryError, FileExistsError):
                return write_file(name, body)
        hashed_path = (
            f"{_INTERNAL_SUBFOLDER}/{hashlib.sha256(name.encode()).hexdigest()}"
        )
        write_file(hashed_path, body)
        return write_file(f"{hashed_path}.name", name.encode())

    def restore_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, body in zip(batch["filename"].to_pylist(), batch["body"]):
                restore_file(name, body.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    counts_df = files.select("filename", "body").mapInArrow(
        restore_partition, "files BIGINT"
    )
    # Cap the batch size: each row is a whole file, and a worker holds several batches in memory.
    batch_settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    with default_settings(files.sparkSession, batch_settings):
        counts_df.write.format("noop").mode("append").save()


def _make_path_resolver() -> Callable[[str], tuple[arrow_fs.FileSystem, str]]:
    """Return a function that resolves a qualified Hadoop path to an Arrow file system and path."""
    filesystem_cache = {}

    def resolve(path: str) -> tuple[arrow_fs.FileSystem, str]:
        prefix, suffix = re.fullmatch(
            r"(?s)(\w+:(?://[^/]*)?/[^/]*)(.*)", path
        ).groups()
        if prefix not in filesystem_cache:
            uri = quote(re.sub(r"\As3[an]:", "s3:", prefix), safe=":/@")
            filesystem_cache[prefix] = arrow_fs.FileSystem.from_uri(uri)
        filesystem, base_path = filesystem_cache[prefix]
        return filesystem, base_path + suffix

    return resolve


def _create_small_file_session(spark: SparkSession) -> SparkSession:
    """Copy the session and tune the copy for small files, as these settings would slow other scans.

    By default Spark looks up each file in a separate task and adds a 4 MB open cost to its size,
    which creates far too many tasks.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    parallelism = spark.sparkContext.defaultParallelism
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )
    session.conf.set("spark.sql.files.openCostInBytes", "32k")
    return session
