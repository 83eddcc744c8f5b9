"""Strict parsing of delivered CSV files, matching the behaviour of a database bulk loader.

Spark's CSV reader accepts unclosed quotes, cannot distinguish ``""`` from an empty field and
rewrites line breaks inside quotes. Records and fields are therefore split with regular
expressions, which use possessive quantifiers to run in linear time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mastermill.functions.sql import (
    to_select_exprs,
    compute_once,
    first_matching_label,
    literal,
)

_RECORD_PATTERN = literal(r'\G(?!\z)((?:"[^"]*+"|[^"\r\n]++|\r(?!\n))*+)(?:\r?\n|\z)')
_FIELD_PATTERN = literal(r'\G((?:"[^"]*+"|[^",]++)*+),')
_QUOTED_PART_PATTERN = literal(r'"((?:[^"]++|"")*+)"')


def parse_csv_files(files: DataFrame, width: int) -> DataFrame:
    """Parse each file's ``body`` and add ``records`` and ``problem`` columns.

    ``records`` holds the raw fields, quotes included, of every record after the header.
    ``problem`` is set if a quote is unclosed or a record does not have ``width`` fields.
    """
    lines = f"filter(regexp_extract_all(body, {_RECORD_PATTERN}, 1), (line, position) -> position > 0)"
    fields = (
        f"""IF(contains(line, '"'), regexp_extract_all(concat(line, ','), {_FIELD_PATTERN}, 1), """
        "split(line, ','))"
    )
    parse_error = first_matching_label(
        {
            "unclosed_quote": """(octet_length(body) - octet_length(replace(body, '"'))) % 2 = 1""",
            "wrong_field_count": f"exists(records, record -> size(record) != {width})",
        }
    )
    records = compute_once({"records": f"transform({lines}, line -> {fields})"})
    return files.selectExpr("*", records).selectExpr("*", f"{parse_error} AS problem")


def extract_csv_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the records of well-formed ``files`` as ``csv_name`` followed by ``columns``.

    Fields map to columns by position and are not trimmed. An unquoted empty field becomes null
    and a quoted one becomes an empty string.
    """
    return (
        extract_csv_records_with_errors(files, columns)
        .filter("reason IS NULL")
        .drop("reason", "body")
    )


def extract_csv_records_with_errors(
    files: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Like ``extract_csv_records``, plus a row with ``reason`` and ``body`` per malformed file."""
    unquoted = (
        f"""CASE WHEN field = '' THEN NULL WHEN contains(field, '"') """
        f"""THEN replace(regexp_replace(field, {_QUOTED_PART_PATTERN}, '$1'), '""', '"') ELSE field END"""
    )
    field_exprs = {name: f"fields[{position}]" for position, name in enumerate(columns)}
    metadata_cols = ("csv_name", "reason", "body")
    rejected_body = "IF(problem IS NULL, NULL, body)"
    return (
        parse_csv_files(files, len(columns))
        .selectExpr(
            "filename AS csv_name",
            "problem AS reason",
            f"{rejected_body} AS body",
            "records",
        )
        .selectExpr(
            *metadata_cols,
            "explode(IF(reason IS NULL, records, array(NULL))) AS record",
        )
        .selectExpr(*metadata_cols, f"transform(record, field -> {unquoted}) AS fields")
        .selectExpr(*metadata_cols, *to_select_exprs(field_exprs))
    )
