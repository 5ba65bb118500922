"""The end-to-end daily run: landed pages and exports through Bronze and Silver to Gold."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridhouse.operators import capacity as cap_ops
from gridhouse.operators import energy as energy_ops
from gridhouse.operators.capacity import capacity_bronze
from gridhouse.operators.pages import page_rejects, pages_to_bronze
from gridhouse.plans.concurrent import run_together
from gridhouse.plans.layers import build_gold, publish_silver_capacity, publish_silver_energy, table_sizes
from gridhouse.settings import DEFAULT_AS_OF
from gridhouse.sources.sinks import publish, read_published
from gridhouse.sources.tables import read_table
from gridhouse.sources.workspace import run_dir


def energy_capacity_daily_run_job(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, output_root: str | None = None
) -> DataFrame:
    """Run Bronze, Silver and Gold for both feeds with one ``as_of``; report each table's rows.

    Every layer is written and the next layer reads what was written, so a
    lost executor only repeats the stage it was running. The energy and the
    capacity feed run concurrently up to Silver.
    """
    root = output_root or run_dir(spark, "energy_capacity_daily_run")
    sites = read_table(spark, source_dir, "sites")
    pages = read_table(spark, source_dir, "grid_pages")
    reports = read_table(spark, source_dir, "capacity_reports")

    def energy_side():
        publish(pages_to_bronze(pages, sites), root, "bronze_energy")
        publish(page_rejects(pages), root, "bronze_energy_rejects")
        bronze = read_published(spark, root, "bronze_energy")
        silver = energy_ops.silver_energy(bronze, sites, tie_cols=("page_id", "position"))
        return bronze, publish_silver_energy(silver, root, as_of)

    def capacity_side():
        publish(capacity_bronze(reports, as_of), root, "bronze_capacity")
        bronze = read_published(spark, root, "bronze_capacity")
        silver = cap_ops.silver_capacity(bronze.withColumnRenamed("_source_file", "source_file"), sites)
        return bronze, publish_silver_capacity(silver, root, as_of)

    (bronze_energy, silver_e), (bronze_capacity, silver_c) = run_together(energy_side, capacity_side)
    tables = {
        "bronze_energy": bronze_energy,
        "bronze_capacity": bronze_capacity,
        "silver_energy": silver_e,
        "silver_capacity": silver_c,
    }
    tables.update(build_gold(silver_e, silver_c, root, as_of))
    return table_sizes(tables)
