"""Jobs that convert whole-file JSON envelopes into splittable document tables."""

from pyspark.sql import DataFrame

from mastermill.functions.sql import first_matching_label
from mastermill.jobs.running import job
from mastermill.model.documents import DOCUMENT
from mastermill.sources.envelopes import (
    IS_UNREADABLE,
    extract_documents,
    parse_envelopes,
)
from mastermill.sources.folders import with_bodies
from mastermill.sources.formats import JSON_LINES
from mastermill.sources.store import TableStore

DOCUMENTS = "documents"
DOCUMENT_LINES = "document_lines"
UNREADABLE_FILES = "unreadable_files"


def land_documents(store: TableStore, files: DataFrame) -> DataFrame:
    """Write full documents with their file name and index, and quarantine unreadable files."""
    parsed_rows = (
        parse_envelopes(with_bodies(files))
        .selectExpr(
            "filename",
            "problem AS reason",
            f"IF({IS_UNREADABLE}, body, NULL) AS body",
            "documents",
        )
        .selectExpr(
            "* EXCEPT (documents)",
            "posexplode_outer(documents) AS (doc_index, document)",
        )
        .filter("doc_index IS NOT NULL OR body IS NOT NULL")
        .selectExpr("* EXCEPT (document)", "document.*")
    )
    table_columns = {
        DOCUMENTS: ("filename", "doc_index", *DOCUMENT.names),
        UNREADABLE_FILES: ("filename", "reason", "body"),
    }
    with job(store, "land_documents") as commit:
        commit.replace_several(
            parsed_rows,
            first_matching_label({DOCUMENTS: "reason IS NULL"}, UNREADABLE_FILES),
            table_columns,
        )
    return commit.read(DOCUMENTS)


def convert_to_json_lines(store: TableStore, files: DataFrame) -> DataFrame:
    """Rewrite the readable files as JSON Lines and return the written table."""
    with job(store, "convert_to_json_lines") as commit:
        return commit.replace(
            DOCUMENT_LINES, extract_documents(with_bodies(files)), JSON_LINES
        )
