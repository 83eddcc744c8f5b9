import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from mastermill.llm import queries
from mastermill.llm.warc import read_warc, write_warc
from mastermill.llm.warc_format import Archive, gzip_record
from tests.helpers import create_df, collect_sorted_tuples
from tests.llm.corpora import generate_text, add_conflicting_columns

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"


def read_blocks_by_range(data, range_bytes):
    archive = Archive(pa.BufferReader(data), "test")
    return [
        record.block
        for start in range(0, len(data), range_bytes)
        for _, record in archive.records_starting_in(start, start + range_bytes)
    ]


@pytest.mark.parametrize("range_bytes", [1, 2, 7, 100, 10**6])
def test_reads_each_record_exactly_once_for_any_range_size(range_bytes):
    blocks = [
        b"",
        b"\x1f\x8b\x08 is no member",
        b"\r\n\r\nWARC/1.1\r\n",
        gzip.compress(b"text"),
    ]
    data = b"".join(
        gzip_record({"WARC-Type": "resource"}, block, 0) for block in blocks
    )
    assert read_blocks_by_range(data, range_bytes) == blocks


def test_archive_nested_in_payload_is_not_parsed_as_records():
    rng = random.Random(1)
    nested_archive = b"".join(
        gzip_record({"N": n}, rng.randbytes(4000), 6) for n in range(60)
    )
    blocks = [b"first", nested_archive, b"last"]
    data = b"".join(
        gzip_record({"WARC-Type": "resource"}, block, 0) for block in blocks
    )
    assert nested_archive[:10_000] in data
    assert read_blocks_by_range(data, 20_000) == blocks


@pytest.mark.parametrize("range_bytes", [500, 30_000, 10**6])
@pytest.mark.parametrize("place", [0, 40_000, 150_000, -3])
def test_corrupt_archive_raises_error(range_bytes, place):
    rng = random.Random(2)
    data = bytearray().join(
        gzip_record({"N": n}, rng.randbytes(3000), 6) for n in range(60)
    )
    data[place] ^= 0xFF  # Deliberately corrupt one byte.
    with pytest.raises(ValueError, match="damaged"):
        read_blocks_by_range(bytes(data), range_bytes)


def test_edge_case_pages_round_trip_and_duplicates_reference_highest_page_id(
    spark, tmp_path
):
    pages = [(n, f"http://a.example/{n}", "<p>same</p>") for n in range(10, 300)]
    pages += [
        (1, None, None),
        (2, "http://é.example/a b\r\nPage-ID: 9", ""),
        (None, "", ""),
    ]
    pages += [(3, "u", "é😀\r\n\r\n" * 200_000), (4, "u", "twice"), (4, "u", "twice")]
    pages_df = add_conflicting_columns(
        create_df(spark, pages, PAGES_SCHEMA), "digest", "payload", "salt"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            n for n, _, other_html in pages if n and (other_html or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_reference))
    actual = collect_sorted_tuples(queries.warc_round_trip(spark, str(tmp_path)))
    assert actual == sorted(expected, key=lambda row: row[0] or 0)


def test_archives_are_standard_gzip_and_splittable(spark, tmp_path):
    pages = [
        (n, f"http://a.example/{n}", generate_text(n % 40, 3 if n % 2 else 99))
        for n in range(80)
    ]
    output_dir = tmp_path / "crawl 1"
    write_warc(
        create_df(spark, pages, PAGES_SCHEMA), str(output_dir), min_revisit_bytes=100
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\n") == 80

    responses_df = read_warc(spark, str(output_dir), range_bytes=333).filter(
        "record_type = 'response'"
    )
    expected = [(url, html) for n, url, html in pages if n % 2 or n >= 40]
    assert collect_sorted_tuples(responses_df, "url", "string(payload)") == sorted(
        expected
    )
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, pages, PAGES_SCHEMA), str(output_dir))


def test_empty_input_returns_no_records(spark, tmp_path):
    create_df(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.warc_round_trip(spark, str(tmp_path)).isEmpty()
