"""Queries for material relationships, feed statistics and model predictions."""

from pyspark.sql import DataFrame, SparkSession

from mastermill.functions.sql import literal
from mastermill.jobs import publishing
from mastermill.learning import gross_weights, material_groups, outliers
from mastermill.model.market import DEFAULT_MARKET
from mastermill.model.targets import MATERIAL
from mastermill.queries.workspace import create_store, read_documents
from mastermill.reports import feed, relations, units
from mastermill.sources.tables import read_table


def successor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each material to its final successor."""
    return relations.successor_chains(read_documents(spark, data_dir))


def material_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group materials linked by shared material numbers or barcodes."""
    return relations.identity_groups(read_documents(spark, data_dir))


def golden_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one master record per group of linked materials and report conflicts in each group."""
    return publishing.publish_master_records(
        create_store(spark), read_documents(spark, data_dir)
    )


def match_materials_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match materials across the two source systems by description similarity."""
    return relations.match_across_sources(read_table(spark, data_dir, MATERIAL.table))


def packaging_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each material's packaging hierarchy, from the pallet down to the innermost unit."""
    return units.packaging_levels(read_documents(spark, data_dir))


def cross_source_unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units of measure for material numbers present in both source systems."""
    return units.find_unit_conflicts(read_documents(spark, data_dir))


def approx_distinct_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct material counts per source and month from stored, mergeable sketches."""
    documents = read_documents(spark, data_dir)
    return feed.estimate_distinct_materials(
        publishing.publish_material_sketches(create_store(spark), documents)
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from send to arrival for each source."""
    return feed.compute_delay_percentiles(read_documents(spark, data_dir))


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent materials, brands and editors in the feed."""
    return feed.find_frequent_values(read_documents(spark, data_dir))


def predict_material_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the material group of each material in the market."""
    materials = read_table(spark, data_dir, MATERIAL.table)
    market_materials = materials.filter(
        f"countrycode = {literal(DEFAULT_MARKET.country)}"
    )
    return material_groups.predict_groups(create_store(spark), market_materials)


def estimate_gross_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the gross weight of each material that has a net weight."""
    return gross_weights.estimate_weights(
        create_store(spark), read_documents(spark, data_dir)
    )


def unusual_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all materials by outlier score relative to their product family, with reasons."""
    return outliers.rank_material_outliers(read_documents(spark, data_dir))
