"""Scans of the landed tables, one Parquet dataset per table under a folder."""

from pyspark.sql import DataFrame, SparkSession

from gridhouse.sources.schemas import schema_of

# Tables that grow with the data; dimensions (sites) stay small and are broadcast.
FACT_TABLES = {
    "capacity_reports", "grid_readings", "grid_pages", "billing_exports", "ticket_requests",
    "rfi_pages", "queue_messages", "event_pushes", "events",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _spread_target(spark: SparkSession) -> int | None:
    """Partitions to spread an under-split scan over: the cores, capped by the shuffle partitions."""
    try:
        cores = int(spark.sparkContext.defaultParallelism)
    except Exception:
        return None
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", str(cores)))
    return max(1, min(cores, shuffle))


def _scan_splits(df: DataFrame) -> int | None:
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return None


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with its declared schema.

    Projections and filters applied later are pushed into the Parquet scan.
    A fact table stored as at most half as many splits as the session's
    cores (one file with a single row group cannot be split) is spread
    round-robin over that many partitions, capped by
    ``spark.sql.shuffle.partitions``, so parsing and partial aggregation do
    not run in one task; Catalyst still pushes filters and column pruning
    below the repartition into the scan. Large inputs made of many files
    already have enough splits and are read as they are.
    """
    df = spark.read.schema(schema_of(name)).parquet(table_path(folder, name))
    if not spread or name not in FACT_TABLES:
        return df
    target = _spread_target(spark)
    splits = _scan_splits(df)
    if target and splits is not None and splits * 2 <= target:
        return df.repartition(target)
    return df
