"""Server capacity: Bronze CSV rows, Silver promotion and anomaly alerts.

Deduplication keeps, per (facility, report time, rack type), the row of the
newest export file and then the earliest arrival. It runs as an aggregation
with map-side combining, so repeated exports collapse before the shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.functions import number_from_text, report_ts, round_half_even, row_fingerprint, safe_ratio
from gridhouse.functions.timefmt import truncate_to_hour
from gridhouse.operators.dimension import facility_lookup
from gridhouse.settings import COOLING_ALERT_CELSIUS, CSV_SOURCE_SYSTEM, EFFICIENT_PUE, HIGH_UTILIZATION_PCT
from gridhouse.sources.schemas import CAPACITY_CSV_COLUMNS

SILVER_CAPACITY_COLUMNS = [
    "facility_id", "report_timestamp", "rack_type", "report_hour", "total_rack_units",
    "occupied_rack_units", "server_utilization_pct", "cooling_temp_celsius", "cooling_efficiency_pue",
    "active_servers", "failed_servers", "maintenance_servers", "network_throughput_gbps",
    "network_utilization_pct", "availability_pct", "is_high_utilization", "is_cooling_alert",
    "is_pue_efficient", "facility_metro", "facility_region", "ingest_seq", "source_file",
]

_KEY = ["facility_id", "report_timestamp", "rack_type"]


def file_date(source_file: Column) -> Column:
    """The YYYYMMDD date in an export file name as a DATE (NULL if absent or invalid)."""
    digits = F.regexp_extract(source_file, r"([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def csv_bronze(
    rows: DataFrame,
    business_columns: list[str],
    as_of: datetime,
    file_col: str = "source_file",
    other_columns: tuple[str, ...] = ("ingest_seq",),
) -> DataFrame:
    """Bronze CSV rows: business columns unchanged plus file, system, batch and row-hash audit columns."""
    batch = f"csv_{as_of:%Y%m%d_%H%M%S}"
    return rows.select(
        *other_columns,
        *business_columns,
        F.col(file_col).alias("_source_file"),
        F.lit(CSV_SOURCE_SYSTEM).alias("_source_system"),
        row_fingerprint(*business_columns).alias("_row_hash"),
        F.lit(as_of.strftime("%Y-%m-%dT%H:%M:%S")).alias("_ingestion_timestamp"),
        F.lit(batch).alias("_batch_id"),
    )


def capacity_bronze(reports: DataFrame, as_of: datetime) -> DataFrame:
    return csv_bronze(reports, CAPACITY_CSV_COLUMNS, as_of)


def parse_capacity(reports: DataFrame) -> DataFrame:
    """Typed capacity rows."""
    util = number_from_text("server_utilization_pct")
    pue = number_from_text("cooling_efficiency_pue")
    return reports.select(
        "facility_id",
        report_ts("report_timestamp").alias("report_timestamp"),
        "rack_type",
        "report_hour",
        "total_rack_units",
        "occupied_rack_units",
        util.alias("server_utilization_pct"),
        "cooling_temp_celsius",
        pue.alias("cooling_efficiency_pue"),
        "active_servers",
        "failed_servers",
        "maintenance_servers",
        number_from_text("network_throughput_gbps").alias("network_throughput_gbps"),
        "network_utilization_pct",
        "ingest_seq",
        "source_file",
    )


def with_capacity_flags(typed: DataFrame) -> DataFrame:
    """Typed capacity rows with availability and the three alert flags."""
    servers = F.col("active_servers") + F.col("failed_servers") + F.col("maintenance_servers")
    return typed.withColumns(
        {
            "availability_pct": round_half_even(safe_ratio(F.col("active_servers"), servers) * 100.0, 2),
            "is_high_utilization": F.coalesce(F.col("server_utilization_pct") > HIGH_UTILIZATION_PCT, F.lit(False)),
            "is_cooling_alert": F.coalesce(F.col("cooling_temp_celsius") > COOLING_ALERT_CELSIUS, F.lit(False)),
            "is_pue_efficient": F.coalesce(F.col("cooling_efficiency_pue") < EFFICIENT_PUE, F.lit(False)),
        }
    )


def silver_capacity(reports: DataFrame, sites: DataFrame) -> DataFrame:
    """One Silver row per (facility, report time, rack type) from raw capacity export rows.

    Per key the row of the newest export file wins, ties to the smallest
    ingest_seq; then rows with a NULL facility, time or utilization drop.
    Unknown facilities stay, with NULL metro and region.
    """
    typed = parse_capacity(reports)
    payload = [c for c in typed.columns if c not in _KEY]
    winner = F.max(
        F.struct(
            file_date(F.col("source_file")).alias("_file_day"),
            (-F.col("ingest_seq")).alias("_first_seq"),
            *[F.col(c) for c in payload],
        )
    ).alias("_w")
    deduped = typed.groupBy(*_KEY).agg(winner).select(*_KEY, *[F.col(f"_w.{c}").alias(c) for c in payload])
    valid = deduped.where(
        F.col("facility_id").isNotNull()
        & F.col("report_timestamp").isNotNull()
        & F.col("server_utilization_pct").isNotNull()
    )
    enriched = with_capacity_flags(valid).join(facility_lookup(sites), "facility_id", "left")
    return enriched.select(*SILVER_CAPACITY_COLUMNS)


def anomaly_alerts(silver: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Facility-hours whose utilization, temperature or PUE is unusual for that facility.

    Each facility's own mean and standard deviation per metric set its normal
    band; an hour (mean over its rack types) whose value lies more than
    ``z_threshold`` deviations away is an alert. Raw rows are first reduced to one
    row per facility-hour (map-side combined), so the per-facility window
    that computes the baseline holds at most one row per hour of history.
    """
    hourly = (
        silver.withColumn("report_hour_ts", truncate_to_hour("report_timestamp"))
        .groupBy("facility_id", "report_hour_ts")
        .agg(
            F.avg("server_utilization_pct").alias("utilization"),
            F.avg("cooling_temp_celsius").alias("temperature"),
            F.avg("cooling_efficiency_pue").alias("pue"),
        )
    )
    metrics = ["utilization", "temperature", "pue"]
    facility = Window.partitionBy("facility_id")
    joined = hourly.withColumns(
        {
            **{f"_{m}_mean": F.avg(m).over(facility) for m in metrics},
            **{f"_{m}_std": F.stddev_samp(m).over(facility) for m in metrics},
        }
    )
    scored = joined.select(
        "facility_id",
        "report_hour_ts",
        *metrics,
        *[
            safe_ratio(F.col(m) - F.col(f"_{m}_mean"), F.col(f"_{m}_std")).alias(f"{m}_z")
            for m in metrics
        ],
    )
    unusual = [F.coalesce(F.abs(F.col(f"{m}_z")) > z_threshold, F.lit(False)) for m in metrics]
    reasons = F.concat_ws(
        ",", *[F.when(u, F.lit(m)) for u, m in zip(unusual, metrics)]
    )
    return (
        scored.where(unusual[0] | unusual[1] | unusual[2])
        .withColumn("alert_metrics", reasons)
        .select(
            "facility_id",
            F.col("report_hour_ts").alias("report_hour"),
            "utilization",
            "temperature",
            "pue",
            *[F.round(F.col(f"{m}_z"), 3).alias(f"{m}_z") for m in metrics],
            "alert_metrics",
        )
    )

