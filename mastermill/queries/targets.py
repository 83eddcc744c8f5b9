"""Maintenance, validation and reporting queries for the target tables."""

from pyspark.sql import DataFrame, SparkSession

from mastermill.jobs import maintenance, publishing
from mastermill.model.targets import MATERIAL, SALES_ORG, UNIT
from mastermill.queries.workspace import (
    create_store,
    read_documents,
    read_targets,
    create_store_with_targets,
)
from mastermill.reports import catalog, hierarchy, target_checks
from mastermill.sources.tables import read_table


def backfill_material_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the material table from the document archive alone."""
    return maintenance.rebuild_materials(
        create_store(spark), read_documents(spark, data_dir)
    )


def prune_sales_org_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales table without the sales areas that were removed at the source."""
    store = create_store_with_targets(spark, data_dir, [SALES_ORG])
    return maintenance.prune_sales_areas(store, read_documents(spark, data_dir))


def compact_unit_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit table with its accumulated duplicates merged."""
    return maintenance.compact_units(create_store_with_targets(spark, data_dir, [UNIT]))


def load_all_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the assortment of every market in the rule table, partitioned by country."""
    return publishing.publish_assortments(
        create_store(spark),
        read_documents(spark, data_dir),
        read_table(spark, data_dir, "market_rules"),
    )


def export_target_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three target tables as one nested JSON document per material."""
    return publishing.publish_target_documents(
        create_store(spark), *read_targets(spark, data_dir)
    )


def stale_target_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale target materials that are no longer backed by the source data."""
    return target_checks.find_stale_materials(
        read_table(spark, data_dir, MATERIAL.table), read_documents(spark, data_dir)
    )


def target_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find material numbers that violate referential integrity across the three target tables."""
    return target_checks.check_referential_integrity(*read_targets(spark, data_dir))


def barcode_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each barcode and flag those shared by multiple materials."""
    return target_checks.build_barcode_report(read_table(spark, data_dir, UNIT.table))


def weight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units whose gross weight is implausible for their contents."""
    return target_checks.find_implausible_weights(
        read_table(spark, data_dir, UNIT.table)
    )


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active materials with their sales areas, selling units and barcodes."""
    return catalog.build_product_catalog(*read_targets(spark, data_dir))


def sales_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active materials by organisation, channel and business group, with all subtotals."""
    return catalog.compute_sales_coverage(
        read_table(spark, data_dir, MATERIAL.table),
        read_table(spark, data_dir, SALES_ORG.table),
    )


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up materials and brands to every node of the product hierarchy."""
    return hierarchy.build_hierarchy_rollup(read_table(spark, data_dir, MATERIAL.table))


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product hierarchy, flagging codes with multiple parents or names."""
    return hierarchy.find_hierarchy_conflicts(
        read_table(spark, data_dir, MATERIAL.table)
    )
