"""Write pages to compressed WARC archives and read archives in parallel by byte range.

Tasks open archives with PyArrow, so they can be stored on a mounted disk, HDFS, S3 or GCS.
"""

import math
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mastermill.llm.arrays import split_batches
from mastermill.llm.frames import checkpoint_table, ensure_parallelism
from mastermill.llm.warc_format import Archive, Record, gzip_record
from mastermill.operators.salting import find_hot_keys, join_salted
from mastermill.sources.filesystem import FileSystem
from mastermill.sources.scratch import temporary_folder

BATCH_BYTES = 4 << 20
TASK_BYTES = 128 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n|\Z")
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload_col: str) -> Column:
    """Return the SHA-1 of a binary column in upper-case base32, as used in WARC headers."""
    hex_chunks = f"regexp_extract_all(sha1({payload_col}), '.{{10}}', 0)"
    digits = F.expr(
        f"array_join(transform({hex_chunks}, x -> lpad(conv(x, 16, 32), 8, '0')), '')"
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    gzip_level: int = 3,
) -> None:
    """Write one record per row of ``pages`` to a new ``output_dir``, with one archive per task.

    Pages with identical ``html`` of at least ``min_revisit_bytes`` are deduplicated: the largest
    ``page_id`` becomes the response record and the others become revisit records with no payload.
    The ID is stored in the ``Page-ID`` header. Each archive is written to a temporary file and
    renamed when complete, so task retries leave no partial or duplicate records.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Spaces and control
    characters in URLs are percent-encoded. A null ID is omitted and sorts lowest. Duplicate rows
    produce duplicate records, other columns are ignored, and empty input gives an empty directory.
    """
    spark = pages.sparkSession
    filesystem = FileSystem(spark, output_dir)
    if filesystem.exists(output_dir):
        raise FileExistsError(output_dir)
    filesystem.make_folder(output_dir)
    output_uri = filesystem.qualified(output_dir)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches(batches, "payload", BATCH_BYTES)
        if (first_batch := next(batches, None)) is None:
            return
        arrow_fs, root = _resolve_filesystem(output_uri)
        final_path = f"{root}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        temp_path = f"{final_path}.{uuid.uuid4().hex}.draft"
        with arrow_fs.open_output_stream(temp_path, compression=None) as sink:
            for batch in chain([first_batch], batches):
                sink.write(
                    b"".join(
                        _member(page, date, gzip_level) for page in batch.to_pylist()
                    )
                )
        arrow_fs.move(temp_path, final_path)
        yield pa.record_batch({"path": [final_path]})

    payloads = (
        ensure_parallelism(pages)
        .selectExpr(
            "bigint(page_id)", "string(url)", "binary(coalesce(html, '')) AS payload"
        )
        .withColumn("digest", payload_digest("payload"))
    )
    with temporary_folder(spark) as temp_dir:
        duplicates = checkpoint_table(
            payloads.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page_id").alias("response_id"), F.count("*").alias("count"))
            .where("count > 1"),
            temp_dir,
        )
        hot_keys = find_hot_keys(duplicates, "digest")
        records = join_salted(
            payloads, duplicates.drop("count"), "digest", "page_id", hot_keys, "left"
        )
        records.mapInArrow(write_archive, "path string").write.format("noop").mode(
            "append"
        ).save()


def read_warc(spark: SparkSession, path: str, range_bytes: int = 4 << 20) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files at or below ``path``, without an index.

    Files are divided into splits of ``range_bytes``. A task scans each split for the gzip magic
    bytes, validates candidates by decompressing and parsing them, and reads the records that start
    in the split, so each is read exactly once whatever its size. A corrupt archive fails the read.

    Returns ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, all header
    ``fields`` keyed by lower-case name, and the content as ``http_head`` (if HTTP) and ``payload``.
    """
    archives = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
        .where("length > 0")
    )
    total_bytes = archives.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(
        2 * spark.sparkContext.defaultParallelism, math.ceil(total_bytes / TASK_BYTES)
    )
    splits = archives.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {range_bytes})) AS start"
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in _read_range(
                split["path"], split["start"], split["start"] + range_bytes
            ):
                rows.append(row)
                buffered_bytes += len(row["payload"]) + 1024
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    partitioned_splits = splits.repartitionByRange(n_tasks, "path", "start")
    return partitioned_splits.mapInArrow(read_splits, from_arrow_schema(_RECORD_SCHEMA))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _member(page: dict, date: str, gzip_level: int) -> bytes:
    is_revisit = page["response_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda m: quote(m[0]), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["response_id"], page["digest"]) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD % len(page["payload"])
    return gzip_record(
        fields, http_head if is_revisit else http_head + page["payload"], gzip_level
    )


def _read_range(path: str, start: int, stop: int) -> Iterator[dict]:
    arrow_fs, file_path = _resolve_filesystem(path)
    with arrow_fs.open_input_file(file_path) as source:
        for offset, record in Archive(source, path).records_starting_in(start, stop):
            yield {"path": path, "offset": offset, **_record_to_row(record)}


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    http_head = None
    payload = record.block
    if fields.get("content-type", "").lower().startswith("application/http"):
        sep = _END_OF_HEAD.search(payload)
        http_head = payload[: sep.start()].decode("latin-1")
        payload = payload[sep.end() :]
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "fields": list(fields.items()),
        "http_head": http_head,
        "payload": payload,
    }
