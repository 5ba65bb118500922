"""Writers for Bronze, Silver and Gold tables.

Full replacement goes through versioned folders and an append-only publish
log, so a reader sees either the previous complete table or the new one,
never a half-written folder. Partial refreshes replace only the touched
partitions (dynamic partition overwrite).
"""

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.sources.workspace import path_exists


def publish(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: list[str] | None = None,
    meta: dict | None = None,
) -> str:
    """Write ``df`` as a new version of table ``name`` and record it in its log.

    ``meta`` (for example a high-water mark) is stored with the version in the
    log. Returns the folder of the new version. Older versions stay for
    readers that are still scanning them; retention is left to the storage policy.
    """
    version = f"{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    folder = f"{root.rstrip('/')}/{name}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    spark = df.sparkSession
    (
        spark.createDataFrame([(version, folder, json.dumps(meta or {}))], "version string, path string, meta string")
        .coalesce(1)
        .write.mode("append")
        .json(f"{root.rstrip('/')}/{name}/_publish_log")
    )
    return folder


def latest_version(spark: SparkSession, root: str, name: str) -> tuple[str, dict] | None:
    """(folder, meta) of the newest published version of ``name``, or None if there is none."""
    log_path = f"{root.rstrip('/')}/{name}/_publish_log"
    if path_exists(spark, log_path) is False:
        return None
    try:
        log = spark.read.schema("version string, path string, meta string").json(log_path)
        row = log.agg(F.max_by(F.struct("path", "meta"), "version").alias("v")).collect()[0]["v"]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    if row is None:
        return None
    return row["path"], json.loads(row["meta"] or "{}")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest published version of table ``name``."""
    latest = latest_version(spark, root, name)
    if latest is None:
        raise FileNotFoundError(f"table {name} has not been published under {root}")
    return spark.read.parquet(latest[0])


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Rows are rebalanced by the partition columns first, so each partition is
    written as one file (or a few, when adaptive execution splits a big one)
    rather than one small file per task.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_daily_csv(df: DataFrame, path: str, day_col: str) -> None:
    """One headed CSV folder per day; a rerun replaces only the days it holds.

    Fields holding commas, quotes or line breaks are quoted, quotes are doubled,
    and values keep their outer spaces. Rows are rebalanced by day: a normal
    day becomes one file, and adaptive execution splits an oversized day into
    several files instead of one huge task.
    """
    (
        df.hint("rebalance", day_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .partitionBy(day_col)
        .csv(path)
    )


def scratch(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write an intermediate result once under a fresh folder of ``root`` and read it back.

    Later steps that use it twice read the written files instead of
    recomputing the plan, and the lineage is cut at this point.
    """
    path = f"{root.rstrip('/')}/_work/{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
