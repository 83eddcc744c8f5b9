"""Jobs that publish derived tables for downstream systems."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from mastermill.functions.predicates import one_of
from mastermill.jobs.running import job
from mastermill.plans.assortments import build_assortments
from mastermill.plans.current import get_current_documents, get_latest_deliveries
from mastermill.plans.golden import build_golden_records
from mastermill.plans.nesting import build_target_documents
from mastermill.reports.feed import build_monthly_sketches
from mastermill.reports.relations import identity_groups
from mastermill.session import (
    MAX_FILTER_KEYS,
    default_settings,
    get_runtime_filter_settings,
)
from mastermill.sources.formats import JSON_LINES
from mastermill.sources.scratch import materialize, temporary_folder
from mastermill.sources.store import TableStore

CURRENT_DOCUMENTS = "current_documents"
ASSORTMENTS = "assortments"
TARGET_DOCUMENTS = "target_documents"
MATERIAL_SKETCHES = "material_sketches"
MASTER_RECORDS = "master_records"
MASTER_REFERENCES = "master_references"


def publish_current_documents(store: TableStore, documents: DataFrame) -> DataFrame:
    """Publish each material's full current document as a snapshot table.

    A first pass over keys, timestamps and ids finds the current documents to avoid shuffling the
    rest. If there are too many materials for a runtime join filter, full documents are compared.
    """
    spark = store.spark
    with job(store, "publish_current_documents") as commit, temporary_folder(
        spark
    ) as temp_dir:
        latest = materialize(get_latest_deliveries(documents), temp_dir)
        material_count = latest.count()
        if material_count > MAX_FILTER_KEYS:
            return commit.replace(CURRENT_DOCUMENTS, get_current_documents(documents))
        with default_settings(spark, get_runtime_filter_settings(material_count)):
            return commit.replace(
                CURRENT_DOCUMENTS, get_current_documents(documents, latest)
            )


def publish_master_records(store: TableStore, documents: DataFrame) -> DataFrame:
    """Publish one golden record per product and a material-to-record cross-reference table."""
    with job(store, "publish_master_records") as commit:
        members = commit.replace(MASTER_REFERENCES, identity_groups(documents))
        return commit.replace(MASTER_RECORDS, build_golden_records(documents, members))


def publish_assortments(
    store: TableStore,
    documents: DataFrame,
    rules: DataFrame,
    countries: Collection[str] | None = None,
) -> DataFrame:
    """Publish the market assortments, partitioned by country.

    If ``countries`` is given, only those partitions are overwritten.
    """
    if countries is not None:
        rules = rules.filter(one_of("countrycode", countries))
    with job(store, "publish_assortments") as commit:
        commit.replace_partitions(
            ASSORTMENTS, build_assortments(documents, rules), "countrycode", countries
        )
    return commit.read(ASSORTMENTS)


def publish_target_documents(
    store: TableStore, materials: DataFrame, sales: DataFrame, units: DataFrame
) -> DataFrame:
    """Publish the targets as nested JSON partitioned by country, and return the written table."""
    documents = build_target_documents(materials, sales, units)
    with job(store, "publish_target_documents") as commit:
        commit.replace_partitions(
            TARGET_DOCUMENTS, documents, "countrycode", file_format=JSON_LINES
        )
    return commit.read(TARGET_DOCUMENTS)


def publish_material_sketches(store: TableStore, documents: DataFrame) -> DataFrame:
    """Publish one mergeable sketch of the received material numbers per source and month."""
    with job(store, "publish_material_sketches") as commit:
        return commit.replace(MATERIAL_SKETCHES, build_monthly_sketches(documents))
