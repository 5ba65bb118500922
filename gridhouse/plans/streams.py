"""Stream jobs over the landed Bronze feeds, taking ``(spark, source_dir)``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridhouse.settings import DEFAULT_AS_OF
from gridhouse.sources.tables import read_table
from gridhouse.sources.workspace import run_dir
from gridhouse.streaming import ingest as streams
from gridhouse.streaming.runner import landed_table


def capacity_csv_stream_job(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, output_root: str | None = None
) -> DataFrame:
    """Continuously append landed capacity export rows to Bronze capacity."""
    root = output_root or run_dir(spark, "capacity_csv_stream")
    return streams.capacity_export_stream(spark, landed_table(source_dir, "capacity_reports"), root, as_of)


def energy_pages_stream_job(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Continuously turn landed energy API pages into Bronze energy rows."""
    root = output_root or run_dir(spark, "energy_pages_stream")
    sites = read_table(spark, source_dir, "sites")
    return streams.energy_page_stream(spark, landed_table(source_dir, "grid_pages"), sites, root)
