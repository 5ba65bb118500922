"""Bronze ingest jobs: capacity and billing CSV exports, energy API pages."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.operators.billing import billing_bronze
from gridhouse.operators.capacity import capacity_bronze, file_date
from gridhouse.operators.pages import BRONZE_ENERGY_COLUMNS, page_rejects, pages_to_bronze
from gridhouse.settings import DEFAULT_AS_OF
from gridhouse.sources.schemas import BILLING_CSV_COLUMNS, CAPACITY_CSV_COLUMNS
from gridhouse.sources.sinks import publish, read_published, write_daily_csv
from gridhouse.sources.tables import read_table
from gridhouse.sources.workspace import run_dir

CAPACITY_BRONZE_COLUMNS = ["ingest_seq", *CAPACITY_CSV_COLUMNS, "_source_file", "_source_system", "_row_hash"]
BILLING_BRONZE_COLUMNS = ["ingest_seq", *BILLING_CSV_COLUMNS, "_source_file", "_source_system", "_row_hash"]


def files_in_window(rows: DataFrame, as_of: datetime, days_back: int | None) -> DataFrame:
    """Rows of export files dated within the ``days_back`` days ending at as_of's date."""
    if days_back is None:
        return rows
    last = as_of.date()
    first = last - timedelta(days=days_back - 1)
    day = file_date(F.col("source_file"))
    return rows.where(day.between(F.lit(first), F.lit(last)))


def _csv_ingest(
    spark: SparkSession,
    rows: DataFrame,
    bronze: DataFrame,
    business_columns: list[str],
    root: str,
    name: str,
) -> str:
    publish(bronze, root, f"bronze_{name}")
    # The export reads the Bronze rows just written instead of scanning the source again.
    written = read_published(spark, root, f"bronze_{name}")
    export = written.select(*business_columns, F.regexp_extract("_source_file", r"([0-9]{8})", 1).alias("export_day"))
    write_daily_csv(export, f"{root}/csv_{name}", "export_day")
    return f"bronze_{name}"


def capacity_csv_ingest_job(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Capacity export rows to Bronze (with audit columns) plus one re-exported CSV folder per day."""
    rows = files_in_window(read_table(spark, source_dir, "capacity_reports"), as_of, days_back)
    root = output_root or run_dir(spark, "capacity_csv_ingest")
    name = _csv_ingest(spark, rows, capacity_bronze(rows, as_of), CAPACITY_CSV_COLUMNS, root, "capacity")
    return read_published(spark, root, name).select(*CAPACITY_BRONZE_COLUMNS)


def billing_csv_ingest_job(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Billing export rows to Bronze (with audit columns) plus one re-exported CSV folder per day."""
    rows = files_in_window(read_table(spark, source_dir, "billing_exports"), as_of, days_back)
    root = output_root or run_dir(spark, "billing_csv_ingest")
    name = _csv_ingest(spark, rows, billing_bronze(rows, as_of), BILLING_CSV_COLUMNS, root, "billing")
    return read_published(spark, root, name).select(*BILLING_BRONZE_COLUMNS)


# Marker the CSV parser substitutes for an unquoted empty field; it never equals real text,
# so unquoted empty fields read as NULL while a quoted "" reads as empty text.
_CSV_NULL_MARKER = "\u0000gridhouse-null\u0000"


def read_daily_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a daily CSV export written by ``write_daily_csv`` (NULL and '' stay distinct)."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", _CSV_NULL_MARKER)
        .option("emptyValue", "")
        .csv(path)
    )


def bronze_energy_ingest_job(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: int | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Landed energy pages to the Bronze energy table; bad pages go to a rejects table."""
    pages = read_table(spark, source_dir, "grid_pages")
    sites = read_table(spark, source_dir, "sites")
    root = output_root or run_dir(spark, "bronze_energy_ingest")
    bronze = pages_to_bronze(pages, sites, as_of, days_back)
    publish(bronze, root, "bronze_energy")
    publish(page_rejects(pages), root, "bronze_energy_rejects")
    return read_published(spark, root, "bronze_energy").select(*BRONZE_ENERGY_COLUMNS)
