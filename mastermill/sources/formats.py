"""Table storage formats, with read and write options that preserve text values."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its write and read options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")

_RFC_4180 = {"header": "true", "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}

# Null and the empty string are both written as an unquoted empty field, which bulk loaders read as
# null. Quoted line breaks make a file unsplittable, so files are kept small.
CSV = FileFormat(
    "csv",
    write_options={
        **_RFC_4180,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "250000",
    },
    read_options={**_RFC_4180, "multiLine": "true", "mode": "FAILFAST"},
)

# For data that is highly repetitive across adjacent rows. Uses the same read options as plain CSV.
GZIPPED_CSV = replace(CSV, write_options={**CSV.write_options, "compression": "gzip"})

JSON_LINES = FileFormat("json", read_options={"mode": "FAILFAST"})

FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV, JSON_LINES)}
