"""Quality, profiling and reconciliation jobs over the Bronze tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridhouse.operators import profile, quality
from gridhouse.operators.billing import revenue_daily
from gridhouse.operators.dimension import unknown_facilities
from gridhouse.settings import DEFAULT_AS_OF
from gridhouse.sources.sinks import publish, read_published, scratch
from gridhouse.sources.tables import read_table, table_path
from gridhouse.sources.workspace import run_dir


def energy_quality_suite_job(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, output_root: str | None = None
) -> DataFrame:
    """Run the Bronze energy suite; write its report and per-check details."""
    root = output_root or run_dir(spark, "energy_quality_suite")
    result = quality.energy_quality_suite(
        read_table(spark, source_dir, "grid_readings"), read_table(spark, source_dir, "sites"), as_of,
        keep=lambda df: scratch(df, root, "suite_groups"),
    )
    publish(result.details.orderBy("check_name", "item"), root, "quality_details")
    publish(result.report, root, "quality_report")
    return read_published(spark, root, "quality_report").select(*quality.SUITE_COLUMNS)


def capacity_quality_suite_job(
    spark: SparkSession, source_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the raw capacity suite; write its report and per-check details."""
    root = output_root or run_dir(spark, "capacity_quality_suite")
    result = quality.capacity_quality_suite(
        read_table(spark, source_dir, "capacity_reports"), read_table(spark, source_dir, "sites"),
        keep=lambda df: scratch(df, root, "suite_groups"),
    )
    publish(result.details.orderBy("check_name", "item"), root, "quality_details")
    publish(result.report, root, "quality_report")
    return read_published(spark, root, "quality_report").select(*quality.SUITE_COLUMNS)


def quarantine_split_job(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, output_root: str | None = None
) -> DataFrame:
    """Return Bronze energy rows that passed; append the rest to the quarantine table."""
    bronze = read_table(spark, source_dir, "grid_readings")
    if "_is_valid" not in spark.read.parquet(table_path(source_dir, "grid_readings")).columns:
        bronze = bronze.drop("_is_valid")
    clean, failed = quality.quarantine_split(bronze, as_of)
    root = output_root or run_dir(spark, "quarantine_split")
    if not failed.isEmpty():
        failed.write.mode("append").parquet(f"{root}/quarantine")
    return clean


def unknown_facilities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility ids of Bronze energy and capacity with no facility dimension row."""
    sites = read_table(spark, source_dir, "sites")
    return unknown_facilities(read_table(spark, source_dir, "grid_readings"), sites, "grid_readings").unionByName(
        unknown_facilities(read_table(spark, source_dir, "capacity_reports"), sites, "capacity_reports")
    )


def ingest_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact profile of the two Bronze tables."""
    return profile.ingest_profile(
        read_table(spark, source_dir, "grid_readings"), read_table(spark, source_dir, "capacity_reports")
    )


def ingest_profile_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile with sketch-based distinct counts (one pass over each table)."""
    return profile.ingest_profile_approx(
        read_table(spark, source_dir, "grid_readings"), read_table(spark, source_dir, "capacity_reports")
    )


def late_arrivals_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per table and file day that belong to an earlier business day."""
    return profile.late_arrivals(
        read_table(spark, source_dir, "capacity_reports"), read_table(spark, source_dir, "billing_exports")
    )


def billing_revenue_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily billed revenue per facility and contract type, repeats counted once."""
    return revenue_daily(read_table(spark, source_dir, "billing_exports"))
