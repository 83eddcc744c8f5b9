"""Flattened views of the document archive."""

from pyspark.sql import DataFrame, SparkSession

from mastermill.jobs import publishing
from mastermill.plans import branches, current, lineage
from mastermill.queries.workspace import create_store, read_documents
from mastermill.reports import catalog, history
from mastermill.sources.tables import read_table


def general_data_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each file's distinct document headers into renamed columns."""
    return branches.flatten_general_data(read_documents(spark, data_dir))


def materials_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that pass their source system's scope rule."""
    return branches.filter_in_scope(read_documents(spark, data_dir))


def classification_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross product of classifications and characteristics per delivered material."""
    return branches.build_classification_pairs(read_documents(spark, data_dir))


def classification_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered materials that pass the market's classification rules."""
    return branches.get_classified_pools(read_documents(spark, data_dir))


def market_sales_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market's sales organisation and channel pairs for each delivered material."""
    return branches.build_sales_areas(read_documents(spark, data_dir))


def units_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all units of measure with factors, volumes and weights parsed as numbers."""
    return branches.parse_units(read_documents(spark, data_dir))


def characteristics_with_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each characteristic with its parent classification."""
    return lineage.explode_characteristics(
        read_table(spark, data_dir, "material_docs", skip=["classifications.longtexts"])
    )


def sales_texts_with_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales text with its parent chain and sales entry, keeping childless parents."""
    return lineage.explode_sales_texts(read_table(spark, data_dir, "material_docs"))


def material_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all texts from the latest documents into one table for translators."""
    return catalog.extract_material_texts(
        read_table(
            spark, data_dir, "material_docs", skip=["classifications.characteristics"]
        )
    )


def characteristics_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the market's characteristics into one row per material."""
    return catalog.pivot_characteristics(read_documents(spark, data_dir))


def latest_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each material's latest document and return its main fields."""
    documents = read_table(spark, data_dir, "material_docs")
    return current.build_material_overview(
        publishing.publish_current_documents(create_store(spark), documents)
    )


def material_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each material's main attributes."""
    return history.build_validity_periods(read_documents(spark, data_dir))


def material_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units, sales areas and descriptions added or removed by each delivery."""
    return history.build_change_feed(read_documents(spark, data_dir))
