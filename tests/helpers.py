"""Helpers for building test inputs and comparing results."""

import json
import tomllib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)


def run_query(query, spark, data_dir):
    """Run a predefined query and check its output against the expected schema, if one is declared."""
    result_df = query(spark, data_dir)
    if expected_ddl := RESULT_COLUMNS.get(query.__name__):
        assert (
            result_df.schema.simpleString()
            == DataType.fromDDL(expected_ddl).simpleString()
        )
    return result_df


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts; missing dict keys become null."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *expressions):
    """Collect a DataFrame as sorted tuples, optionally selecting SQL expressions first."""
    selected_df = df.selectExpr(*expressions) if expressions else df
    return sorted(
        (tuple(row) for row in selected_df.collect()),
        key=lambda row: list(map(_rank, row)),
    )


def read_parquet_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_same_rows(df, expected_rows):
    """Assert that a DataFrame matches a list of dicts, ignoring order but counting duplicates."""
    actual, expected = (
        Counter(map(_comparable, rows)) for rows in (collect_dicts(df), expected_rows)
    )
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:2]}\nmissing: {missing[:2]}"


def make_material(number="1", **changes):
    """Build a material document in scope for the default market, with one record of each type."""
    chain = {
        "distributionChannel": "91",
        "salesTexts": [{"text": "Keep dry", "language": "EN"}],
    }
    return {
        "materialId": f"id-{number}",
        "materialNumber": number,
        "source": "08",
        "generalData": {"materialType": "FERT"},
        "classifications": [
            {"name": "SG_CORN", "characteristics": [{"name": "SG_BRAND"}]}
        ],
        "sales": [{"salesOrg": "IN01", "distributionChains": [chain]}],
        "materialDescriptions": [{"description": f"Seed {number}", "language": "EN"}],
        "unitsOfMeasure": [{"alternateUnitOfMeasure": "BAG", "conversionFactor": "5"}],
    } | changes


def make_material_with_description(number, description, **changes):
    return make_material(
        number,
        materialDescriptions=[{"description": description, "language": "EN"}],
        **changes,
    )


def to_json_payload(*documents):
    return json.dumps({"materials": documents})


def write_landing_file(landing_dir, filename, *documents):
    """Write documents as a JSON file to a landing directory on disk."""
    Path(landing_dir, filename).parent.mkdir(parents=True, exist_ok=True)
    (Path(landing_dir) / filename).write_text(to_json_payload(*documents))


def _rank(value):
    return (value is not None, value)


def _comparable(value):
    if isinstance(value, dict):
        return tuple(
            sorted((name, _comparable(field)) for name, field in value.items())
        )
    if isinstance(value, list):
        return tuple(map(_comparable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
