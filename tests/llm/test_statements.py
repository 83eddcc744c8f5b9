import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mastermill.llm import queries, statements
from tests.helpers import assert_same_rows
from tests.llm.corpora import generate_text


@pytest.fixture(params=["sample", "odd"])
def tables_dir(request, corpus_dir, tmp_path):
    if request.param == "sample":
        return corpus_dir
    texts = [
        None,
        "",
        " \n",
        "é " * 36,
        "x " * 35,
        *[generate_text(1, 34)] * 2,
        *[generate_text(2, 35, "ru")] * 2,
    ]
    texts += [
        f"{generate_text(n, 20)}\t{generate_text(3, 40)}\n{generate_text(-n, 5)}"
        for n in (4, 5)
    ]
    ids = list(range(len(texts)))
    urls = [f"http://a.example/{n}" for n in ids]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), tmp_path / "documents.parquet"
    )
    pages = pa.table({"page_id": ids, "url": urls, "html": texts})
    pq.write_table(pages, tmp_path / "pages.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.warc_round_trip, statements.PAYLOAD_ACCOUNTS, "pages"),
        (
            queries.substring_dedup,
            statements.WORDS_OUTSIDE_REPEATED_PASSAGES,
            "documents",
        ),
    ],
    ids=["archives", "passages"],
)
def test_spark_query_matches_duckdb_sql(spark, tables_dir, query, statement, table):
    with duckdb.connect() as conn:
        conn.register(table, pq.read_table(f"{tables_dir}/{table}.parquet"))
        result = conn.sql(statement)
        expected = [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
    assert_same_rows(query(spark, tables_dir), expected)
