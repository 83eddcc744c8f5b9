"""Strict parsing of delivered JSON files: each file is either parsed in full or rejected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from mastermill.functions.filenames import SOURCE_FILENAME, is_json_file
from mastermill.functions.json_text import (
    array_elements,
    let,
    object_to_map,
    quote_numbers,
    to_tagged_json,
)
from mastermill.functions.sql import compute_once, first_matching_label, literal
from mastermill.model.documents import DOCUMENT, ENVELOPE_KEY
from mastermill.operators.schemas import build_string_schema, select_leaf_fields

NOT_A_JSON_FILE = "not_a_json_file"
IS_UNREADABLE = f"problem != {literal(NOT_A_JSON_FILE)}"
UNREADABLE_LINE = "unreadable_line"

_STRICT_JSON_OPTIONS = (
    "map('columnNameOfCorruptRecord', 'corrupt', "
    "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Spark ignores anything after the first JSON value. To detect trailing content, each body is
# wrapped in a two-element array whose second element, a sentinel, is only reached if nothing else
# follows the envelope.
_END_SENTINEL = "end_of_delivered_file"
_BODY_PREFIX = literal('{"file":[')
_BODY_SUFFIX = literal(f',{{"{_END_SENTINEL}":true}}]}}')

# Only inspects the text after each colon, which is several times faster than searching for numbers.
_INTEGERS_ONLY_PATTERN = (
    r'\A(?>[^:]*:(?: "|(?!\s*(?:-?\d+[.eE]|-0))|(?<=\d:)))*+[^:]*+\z'
)


def parse_envelopes(
    files: DataFrame, document_schema: DataType = DOCUMENT
) -> DataFrame:
    """Parse rows of ``filename`` and ``body``, adding ``documents`` and ``problem`` columns.

    Exactly one of the new columns is null. A file is readable if it is named ``*.json`` and holds
    a single JSON object with a ``materials`` array whose nested objects and arrays match
    ``document_schema``. Missing keys become null, unknown keys are ignored, and numbers and
    booleans are read as strings.
    """
    envelope_type = f"STRUCT<{ENVELOPE_KEY}: ARRAY<{document_schema.simpleString()}>, {_END_SENTINEL}: BOOLEAN>"
    schema = literal(f"file ARRAY<{envelope_type}>, corrupt STRING")
    wrapped = (
        f"concat({_BODY_PREFIX}, {_preserve_number_literals('body')}, {_BODY_SUFFIX})"
    )
    parsed = f"IF({is_json_file('filename')}, from_json({wrapped}, {schema}, {_STRICT_JSON_OPTIONS}), NULL)"
    parse_failed = f"NOT (corrupt IS NULL AND size(file) = 2 AND get(file, 1).{_END_SENTINEL} <=> true)"
    documents = f"get(file, 0).{ENVELOPE_KEY}"
    parse_error = first_matching_label(
        {
            NOT_A_JSON_FILE: f"NOT {is_json_file('filename')}",
            "empty_file": "body = ''",
            "not_utf8": "NOT is_valid_utf8(body)",
            "wrong_structure": f"{parse_failed} AND {_is_single_json_value('body')}",
            "malformed_json": parse_failed,
            "no_materials_list": f"{documents} IS NULL",
        }
    )
    return (
        files.selectExpr("*", f"inline_outer(array({parsed}))")
        .selectExpr("*", compute_once({"problem": parse_error}))
        .selectExpr("*", f"IF(problem IS NULL, {documents}, NULL) AS documents")
        .drop("file", "corrupt")
    )


def extract_documents(files: DataFrame) -> DataFrame:
    """Explode readable files into a row per document: ``filename``, ``doc_index`` and fields."""
    return (
        parse_envelopes(files)
        .selectExpr("filename", "posexplode(documents) AS (doc_index, document)")
        .selectExpr("filename", "doc_index", "document.*")
    )


def read_json_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read documents from JSON Lines files, which are splittable regardless of size.

    A record may specify its original ``filename``, which defaults to the file being read.
    ``unreadable_line`` holds the raw text of a corrupt record and is null otherwise.
    """
    schema = StructType(
        [*build_string_schema(["filename", UNREADABLE_LINE]), *DOCUMENT]
    )
    lines = spark.read.json(
        list(paths), schema, columnNameOfCorruptRecord=UNREADABLE_LINE
    )
    filename = f"coalesce(filename, {SOURCE_FILENAME}) AS filename"
    return lines.selectExpr(filename, *DOCUMENT.names, UNREADABLE_LINE)


def explode_envelope_elements(
    files: DataFrame, key_path: Sequence[str] = (ENVELOPE_KEY,)
) -> DataFrame:
    """Explode the array at ``key_path`` in each body into a tagged JSON ``document`` per element.

    Element schemas and file names are not validated. A file with no elements produces a single
    row with a null ``doc_index``, its ``body`` and its ``problem``.
    """
    return extract_envelope_arrays(files, key_path).selectExpr(
        "* EXCEPT (documents)", "posexplode_outer(documents) AS (doc_index, document)"
    )


def extract_envelope_arrays(
    files: DataFrame, key_path: Sequence[str] = (ENVELOPE_KEY,)
) -> DataFrame:
    """Like ``explode_envelope_elements``, but return one array of tagged ``documents`` per file."""
    # Tagged JSON never contains the sentinel string, so a body cannot spoof it.
    wrapped = (
        f"""concat({_BODY_PREFIX}, {to_tagged_json("body")}, ',"{_END_SENTINEL}"]}}')"""
    )
    parsed = f"from_json({wrapped}, 'file ARRAY<STRING>, corrupt STRING', {_STRICT_JSON_OPTIONS})"
    value = "get(file, 0)"
    for key in key_path:
        value = let("_outer", value, f"{object_to_map('_outer')}[{literal(key)}]")
    is_well_formed = f"is_valid_utf8(body) AND corrupt IS NULL AND get(file, 1) <=> '{_END_SENTINEL}'"
    parse_error = first_matching_label(
        {
            "malformed_json": f"NOT ({is_well_formed})",
            "no_materials_list": "documents IS NULL",
            "no_documents": "size(documents) = 0",
        }
    )
    return (
        files.selectExpr("filename", "body", f"inline_outer(array({parsed}))")
        .selectExpr("*", compute_once({"documents": array_elements(value)}))
        .selectExpr("*", compute_once({"problem": parse_error}))
        .selectExpr(
            "filename",
            "problem",
            "IF(problem IS NULL, NULL, body) AS body",
            "IF(problem IS NULL, documents, NULL) AS documents",
        )
    )


def filter_readable_files(files: DataFrame) -> DataFrame:
    """Return the ``filename`` and ``body`` of the files that ``parse_envelopes`` can read."""
    parsed_files = parse_envelopes(files, select_leaf_fields(DOCUMENT, ()))
    return parsed_files.filter("problem IS NULL").select("filename", "body")


def _preserve_number_literals(body: str) -> str:
    """Quote the numbers in ``body`` if Spark might reformat one, e.g. ``1.50`` to ``1.5``."""
    return f"IF({body} RLIKE {literal(_INTEGERS_ONLY_PATTERN)}, {body}, {quote_numbers(body)})"


def _is_single_json_value(body: str) -> str:
    parsed = f"try_parse_json(concat({_BODY_PREFIX}, {body}, {_BODY_SUFFIX}))"
    return f"try_variant_get({parsed}, '$.file[1].{_END_SENTINEL}', 'boolean')"
