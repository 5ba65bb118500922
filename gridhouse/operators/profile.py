"""Ingest profiles and export-lateness reports over the Bronze tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.functions import hour_period_ts, iso_date, number_from_text, report_ts
from gridhouse.operators.capacity import file_date

PROFILE_COLUMNS = [
    "table_name", "row_count", "distinct_regions", "distinct_facilities", "min_time", "max_time", "valid_count",
]


def _profile(df: DataFrame, name: str, region: str | None, ts, valid, distinct) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("row_count"),
        (distinct(region) if region else F.lit(None)).cast("bigint").alias("distinct_regions"),
        distinct("facility_id").cast("bigint").alias("distinct_facilities"),
        F.min(ts).alias("min_time"),
        F.max(ts).alias("max_time"),
        F.count_if(valid).alias("valid_count"),
    ]
    return df.agg(*aggs).select(F.lit(name).alias("table_name"), *PROFILE_COLUMNS[1:])


def _profiles(readings: DataFrame, reports: DataFrame, distinct) -> DataFrame:
    grid = _profile(
        readings, "grid_readings", "eia_region", hour_period_ts("eia_period"),
        F.col("_is_valid").eqNullSafe(F.lit(True)), distinct,
    )
    cap = _profile(
        reports, "capacity_reports", None, report_ts("report_timestamp"),
        number_from_text("server_utilization_pct").isNotNull(), distinct,
    )
    return grid.unionByName(cap)


def ingest_profile(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Rows, exact distinct regions and facilities, time range and valid rows per Bronze table."""
    return _profiles(readings, reports, F.count_distinct)


def ingest_profile_approx(readings: DataFrame, reports: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """As ``ingest_profile`` but with mergeable HLL sketch distinct counts, in one pass.

    The DataSketches HLL sketch (2^``lg_config_k`` buckets, about 0.8% relative
    error at 14) keeps small cardinalities as an exact list of hashed
    coupons, so counts of a few hundred values come out exact, while large
    ones are estimated from partial sketches merged across tasks.
    """
    return _profiles(readings, reports, lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(c)), lg_config_k)))


def late_arrivals(reports: DataFrame, billing: DataFrame) -> DataFrame:
    """Rows per table and export file day, and how many of them belong to an earlier business day."""
    cap = reports.select(
        F.lit("capacity_reports").alias("table_name"),
        file_date(F.col("source_file")).alias("file_date"),
        F.to_date(report_ts("report_timestamp")).alias("business_date"),
    )
    bill = billing.select(
        F.lit("billing_exports").alias("table_name"),
        file_date(F.col("source_file")).alias("file_date"),
        iso_date("billing_date").alias("business_date"),
    )
    late = F.col("business_date") < F.col("file_date")
    return (
        cap.unionByName(bill)
        .groupBy("table_name", "file_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(late).alias("late_rows"),
            F.max(F.when(late, F.datediff("file_date", "business_date"))).cast("int").alias("max_lag_days"),
        )
    )
