"""Expressions that extract metadata from input file names."""

from mastermill.functions.sql import literal, struct_of
from mastermill.functions.values import empty_to_null

# Name of a row's source file, decoded because Spark reports it URL-encoded.
SOURCE_FILENAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"

VERSION_DIGITS = len("yyyyMMddHHmmss")

_VERSION = literal(r"_(\d{14})\.json\z")
_VERSION_PARTS = literal(r"\A(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z")


def is_json_file(filename: str) -> str:
    """Check for a lower-case ``.json`` extension; other files are not treated as input."""
    return f"endswith({filename}, '.json')"


def file_version(filename: str) -> str:
    """Extract the ``yyyyMMddHHmmss`` version suffix, or null if there is none."""
    return empty_to_null(_version_or_empty(filename))


def version_time(filename: str) -> str:
    """Parse the version as a timestamp, or null if it is missing or invalid."""
    iso = f"regexp_replace({_version_or_empty(filename)}, {_VERSION_PARTS}, '$1-$2-$3 $4:$5:$6')"
    return f"try_cast({iso} AS TIMESTAMP_NTZ)"


def file_sort_key(filename: str) -> str:
    """Build the sort key for load order: version (unversioned files first), then file name."""
    return struct_of({"version": _version_or_empty(filename), "filename": filename})


def _version_or_empty(filename: str) -> str:
    return f"regexp_extract({filename}, {_VERSION}, 1)"
