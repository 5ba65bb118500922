"""Bronze quality checks, their suites, and the quarantine split.

A suite scans its table once: rows are grouped by the duplicate-check key
(partial aggregation collapses repeats map-side), every other check is
counted per group, and one global aggregate folds the groups into a single
row that is then unpivoted to one row per check.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.functions import iso_instant_utc, ntz_literal, number_from_text
from gridhouse.settings import (
    ENERGY_VALUE_MAX,
    ENERGY_VALUE_MIN,
    FRESHNESS_MAX_AGE_HOURS,
    QUARANTINE_REASON,
    UTILIZATION_MAX,
    UTILIZATION_MIN,
)

SUITE_COLUMNS = [
    "check_name", "passed", "records_failed", "suite_name", "total_checks",
    "passed_checks", "failed_checks", "overall_passed",
]


@dataclass
class SuiteResult:
    """A suite's report (one row per check) and its details (one row per offending item)."""

    report: DataFrame
    details: DataFrame


def _suite_report(totals: DataFrame, checks: list[str], suite_name: str) -> DataFrame:
    """Unpivot a one-row table of failure counts into one row per check with suite totals."""
    failed = {name: F.coalesce(F.col(name), F.lit(0)).cast("bigint") for name in checks}
    passed_checks = sum((F.when(failed[name] == 0, 1).otherwise(0) for name in checks), F.lit(0))
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("check_name"),
                failed[name].alias("records_failed"),
                passed_checks.cast("int").alias("passed_checks"),
            )
            for name in checks
        ]
    )
    return totals.select(F.inline(rows)).select(
        "check_name",
        (F.col("records_failed") == 0).alias("passed"),
        "records_failed",
        F.lit(suite_name).alias("suite_name"),
        F.lit(len(checks)).cast("int").alias("total_checks"),
        "passed_checks",
        (F.lit(len(checks)) - F.col("passed_checks")).cast("int").alias("failed_checks"),
        (F.col("passed_checks") == len(checks)).alias("overall_passed"),
    )


def _keyed_suite(
    df: DataFrame,
    key: list[str],
    critical: list[str],
    out_of_range: Column,
    allowed_ids: DataFrame,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Per duplicate-key group: rows, null cells per critical column, range and extra failures."""
    extra = extra or {}
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(out_of_range).alias("_range")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in critical]
    aggs += [F.count_if(cond).alias(f"_x_{name}") for name, cond in extra.items()]
    grouped = df.groupBy(*key).agg(*aggs)
    allowed = allowed_ids.select(F.col("facility_id").alias("_allowed_id")).distinct()
    return grouped.join(allowed, grouped["facility_id"] == allowed["_allowed_id"], "left").withColumn(
        "_bad_facility", F.col("_allowed_id").isNull()
    )


def _details(grouped: DataFrame, critical: list[str]) -> DataFrame:
    nulls = grouped.agg(*[F.sum(f"_null_{c}").alias(c) for c in critical]).select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("item"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("count")) for c in critical]
            )
        )
    ).where(F.col("count") > 0).select(F.lit("no_null_critical_columns").alias("check_name"), "item", "count")
    bad_ids = (
        grouped.where("_bad_facility")
        .groupBy("facility_id")
        .agg(F.sum("_rows").cast("bigint").alias("count"))
        .select(F.lit("valid_facility_ids").alias("check_name"), F.col("facility_id").alias("item"), "count")
    )
    return nulls.unionByName(bad_ids)


ENERGY_CRITICAL = ["eia_period", "facility_id", "eia_value"]
CAPACITY_CRITICAL = ["facility_id", "report_timestamp", "server_utilization_pct"]


def energy_quality_suite(
    bronze: DataFrame,
    sites: DataFrame,
    as_of: datetime,
    max_age_hours: float = FRESHNESS_MAX_AGE_HOURS,
    value_min: float = ENERGY_VALUE_MIN,
    value_max: float = ENERGY_VALUE_MAX,
    keep=None,
) -> SuiteResult:
    """The five Bronze energy checks of suite 'energy_bronze_validation'.

    ``keep`` (optional) stores the per-key counts once, so the report and the
    details read them instead of scanning the table twice.
    """
    critical = ENERGY_CRITICAL
    value = number_from_text("eia_value")
    cutoff = ntz_literal(as_of - timedelta(hours=max_age_hours))
    stale = iso_instant_utc("_ingestion_timestamp") < cutoff
    grouped = _keyed_suite(
        bronze,
        ["eia_period", "facility_id", "eia_region"],
        critical,
        (value < value_min) | (value > value_max),
        sites.where(F.col("grid_code").isNotNull()),
        {"stale": stale},
    )
    if keep is not None:
        grouped = keep(grouped)
    totals = grouped.agg(
        F.sum(sum(F.col(f"_null_{c}") for c in critical)).alias("no_null_critical_columns"),
        F.sum("_range").alias("value_range_eia_value"),
        F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))).alias("no_duplicate_records"),
        F.sum(F.when(F.col("_bad_facility"), F.col("_rows"))).alias("valid_facility_ids"),
        F.sum("_x_stale").alias("timestamp_freshness"),
    )
    checks = ["no_null_critical_columns", "value_range_eia_value", "no_duplicate_records", "valid_facility_ids", "timestamp_freshness"]
    return SuiteResult(_suite_report(totals, checks, "energy_bronze_validation"), _details(grouped, critical))


def capacity_quality_suite(
    reports: DataFrame,
    sites: DataFrame,
    value_min: float = UTILIZATION_MIN,
    value_max: float = UTILIZATION_MAX,
    keep=None,
) -> SuiteResult:
    """Null, range, duplicate and allowed-facility checks of suite 'capacity_bronze_validation'."""
    critical = CAPACITY_CRITICAL
    util = number_from_text("server_utilization_pct")
    grouped = _keyed_suite(
        reports,
        ["facility_id", "report_timestamp", "rack_type"],
        critical,
        (util < value_min) | (util > value_max),
        sites,
    )
    if keep is not None:
        grouped = keep(grouped)
    totals = grouped.agg(
        F.sum(sum(F.col(f"_null_{c}") for c in critical)).alias("no_null_critical_columns"),
        F.sum("_range").alias("value_range_server_utilization_pct"),
        F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))).alias("no_duplicate_records"),
        F.sum(F.when(F.col("_bad_facility"), F.col("_rows"))).alias("valid_facility_ids"),
    )
    checks = ["no_null_critical_columns", "value_range_server_utilization_pct", "no_duplicate_records", "valid_facility_ids"]
    return SuiteResult(_suite_report(totals, checks, "capacity_bronze_validation"), _details(grouped, critical))


def quarantine_split(df: DataFrame, as_of: datetime, flag: str = "_is_valid") -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reason and timestamp) split on a validity flag.

    Rows whose flag is true are clean; false and NULL are quarantined. Without
    the flag column every row is clean.
    """
    if flag not in df.columns:
        return df, df.limit(0).withColumns(
            {"_quarantine_reason": F.lit(QUARANTINE_REASON), "_quarantine_timestamp": ntz_literal(as_of)}
        )
    ok = F.col(flag).eqNullSafe(F.lit(True))
    clean = df.where(ok)
    failed = df.where(~ok).withColumns(
        {"_quarantine_reason": F.lit(QUARANTINE_REASON), "_quarantine_timestamp": ntz_literal(as_of)}
    )
    return clean, failed
