"""Ingest the valid documents from a landing folder that may contain malformed input.

Unlike the load jobs, which accept or reject whole files, this job validates each document.
"""

from pyspark.sql import DataFrame

from mastermill.functions.filenames import is_json_file
from mastermill.functions.json_text import to_plain_text
from mastermill.functions.lists import array_length
from mastermill.functions.sql import compute_once, first_matching_label
from mastermill.jobs.running import job
from mastermill.model.documents import DOCUMENT
from mastermill.operators.json_trees import Shape
from mastermill.operators.projection import union_by_name
from mastermill.sources.envelopes import explode_envelope_elements
from mastermill.sources.folders import with_bodies
from mastermill.sources.store import Snapshot, TableStore

SALVAGED = "salvaged_documents"
QUARANTINE = "inbox_quarantine"

_IS_INPUT_FILE = f"({is_json_file('filename')} AND NOT contains(filename, '/'))"
_TABLE_COLUMNS = {
    SALVAGED: ("filename", "doc_index", *DOCUMENT.names),
    QUARANTINE: ("filename", "doc_index", "reason", "bad_path", "text"),
}


def salvage_documents(store: TableStore, files: DataFrame) -> Snapshot:
    """Write every schema-conforming document in the top-level ``*.json`` files to ``SALVAGED``.

    Malformed files and invalid documents go to ``QUARANTINE`` with their text and reason. For
    documents, ``bad_path`` marks where the schema expects an object or array. Other files are
    recorded as skipped without being read.
    """
    schema = Shape.declared(DOCUMENT)
    validated = (
        explode_envelope_elements(with_bodies(files.filter(_IS_INPUT_FILE)))
        .selectExpr("*", compute_once({"bad_path": schema.first_misfit("document")}))
        .selectExpr("*", "IF(bad_path IS NULL, problem, 'wrong_shape') AS reason")
        .selectExpr(
            "*", f"IF(bad_path IS NULL, body, {to_plain_text('document')}) AS text"
        )
        .selectExpr(
            *_TABLE_COLUMNS[QUARANTINE],
            f"inline(array(IF(reason IS NULL, {schema.read('document')}, NULL)))",
        )
    )
    skipped = files.filter(f"NOT {_IS_INPUT_FILE}").selectExpr(
        "filename", "'skipped' AS reason"
    )
    routing_expr = first_matching_label(
        {SALVAGED: "reason IS NULL"}, otherwise=QUARANTINE
    )
    with job(store, "salvage_documents") as commit:
        commit.replace_several(
            union_by_name([validated, skipped]), routing_expr, _TABLE_COLUMNS
        )
    return commit


def salvage_report(snapshot: Snapshot) -> DataFrame:
    """Report the outcome and summary fields per document, or per file if it yielded none."""
    salvaged = snapshot.read(SALVAGED).selectExpr(
        "filename",
        "doc_index",
        "'landed' AS outcome",
        "materialnumber AS materialnumber",
        "source",
        "dimensions.weightnet AS weightnet",
        f"{array_length('unitsofmeasure')} AS unit_count",
    )
    quarantined = snapshot.read(QUARANTINE).selectExpr(
        "filename", "doc_index", "reason AS outcome", "bad_path"
    )
    return union_by_name([quarantined, salvaged])
