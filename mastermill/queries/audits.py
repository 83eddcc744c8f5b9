"""Audit queries for the landing files, staging table, market rules and loader."""

from pyspark.sql import DataFrame, SparkSession

from mastermill.operators.parallel import repartition_if_small
from mastermill.queries.workspace import read_documents
from mastermill.reports import file_checks, load_log, rule_effects, stage_checks
from mastermill.sources.tables import read_table


def check_required_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that are missing a JSON key required by the load."""
    return file_checks.find_missing_paths(
        repartition_if_small(read_table(spark, data_dir, "landing_files"))
    )


def document_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all key paths in the landing files, including those not in the schema."""
    return file_checks.profile_key_paths(
        repartition_if_small(read_table(spark, data_dir, "landing_files"))
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit files for late, out-of-order and duplicate deliveries."""
    return file_checks.delivery_audit(read_table(spark, data_dir, "landing_files"))


def stage_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would fail a staged file's upsert, along with the conflicting columns."""
    return stage_checks.key_conflicts(read_table(spark, data_dir, "material_stage"))


def stage_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged date strings and flag those that would fail a load."""
    return stage_checks.profile_date_formats(
        read_table(spark, data_dir, "material_stage")
    )


def stage_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column."""
    return stage_checks.profile_columns(read_table(spark, data_dir, "material_stage"))


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the material upsert, including the manually entered values it would overwrite."""
    return stage_checks.preview_material_upsert(
        read_table(spark, data_dir, "material_stage"),
        read_table(spark, data_dir, "material_target"),
    )


def exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the market accepts each material and, if not, which rule excludes it."""
    return rule_effects.get_exclusion_reasons(read_documents(spark, data_dir))


def fanout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many staging rows each delivered material will fan out to."""
    return rule_effects.forecast_fanout(read_documents(spark, data_dir))


def false_sales_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spurious sales areas where staging pairs a distribution chain with the wrong parent."""
    return rule_effects.find_spurious_sales_pairs(read_documents(spark, data_dir))


def unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered codes excluded by each market's allowlists and flag likely misspellings."""
    return rule_effects.find_unlisted_codes(
        read_documents(spark, data_dir), read_table(spark, data_dir, "market_rules")
    )


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files still pending according to the load log, in load order."""
    return load_log.pending_files(
        read_table(spark, data_dir, "landing_files"),
        read_table(spark, data_dir, "load_log"),
    )


def load_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completed files, interruptions, reprocessing and duration for each logged run."""
    return load_log.summarize_runs(read_table(spark, data_dir, "load_log"))
