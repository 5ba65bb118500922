"""Grid demand: Silver promotion, promotion metrics, revisions and early readings.

Deduplication runs as an aggregation keyed by (hour, facility, region): each
map task collapses the re-deliveries it holds before the shuffle, so a hot
region or facility never lands whole in one task. The per-day mean used for
``demand_vs_daily_avg`` is rebuilt from per-key partial sums, which makes it
a mean over all rows before dedup without a second scan.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.functions import hour_period_ts, number_from_text, round_half_even, safe_ratio
from gridhouse.functions.numeric import exact_sum
from gridhouse.functions.timefmt import weekday_name
from gridhouse.operators.dimension import facility_lookup
from gridhouse.settings import DEMAND_TIER_HIGH, DEMAND_TIER_LOW, PEAK_HOUR_FIRST, PEAK_HOUR_LAST

SILVER_ENERGY_COLUMNS = [
    "measurement_timestamp", "facility_id", "source_region", "eia_region_code", "energy_demand_mwh",
    "measurement_date", "measurement_year", "measurement_month", "measurement_day", "measurement_hour",
    "day_of_week", "is_weekend", "is_peak_hour", "facility_metro", "facility_region", "demand_tier",
    "demand_vs_daily_avg", "bronze_ingestion_timestamp", "bronze_batch_id", "ingest_seq",
]

_KEY = ["measurement_timestamp", "facility_id", "source_region"]


def demand_readings(bronze: DataFrame, tie_cols: tuple[str, ...] = ("ingest_seq",)) -> DataFrame:
    """Type-'D' rows with the period, value and ingestion time parsed."""
    return bronze.where(F.col("eia_type") == "D").select(
        hour_period_ts("eia_period").alias("measurement_timestamp"),
        F.col("facility_id"),
        F.col("eia_region").alias("source_region"),
        F.col("eia_respondent").alias("eia_region_code"),
        number_from_text("eia_value").alias("energy_demand_mwh"),
        F.col("_ingestion_timestamp").try_cast("timestamp_ntz").alias("bronze_ingestion_timestamp"),
        F.col("_batch_id").alias("bronze_batch_id"),
        *[F.col(c) for c in tie_cols],
    )


def _newest_first(tie_cols: tuple[str, ...]) -> list[Column]:
    # max() over this prefix picks the latest ingestion; ties go to the smallest tie columns.
    return [F.col("bronze_ingestion_timestamp")] + [-F.col(c) for c in tie_cols]


def latest_per_key(readings: DataFrame, sites: DataFrame, tie_cols: tuple[str, ...] = ("ingest_seq",)) -> DataFrame:
    """One row per (hour, facility, region): the newest delivery plus per-key partial stats.

    Adds ``_arrivals`` (rows of the key), ``_value_sum``/``_value_count`` (non-null
    values of all its rows) and ``_keep`` (the winner survives validation).
    """
    order = _newest_first(tie_cols)
    payload = ["eia_region_code", "energy_demand_mwh", "bronze_ingestion_timestamp", "bronze_batch_id", *tie_cols]
    winner = F.max(
        F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload])
    ).alias("_w")
    keyed = readings.groupBy(*_KEY).agg(
        winner,
        F.count(F.lit(1)).alias("_arrivals"),
        exact_sum("energy_demand_mwh").alias("_value_sum"),
        F.count("energy_demand_mwh").alias("_value_count"),
    )
    keyed = keyed.select(*_KEY, *[F.col(f"_w.{c}").alias(c) for c in payload], "_arrivals", "_value_sum", "_value_count")
    keyed = keyed.join(facility_lookup(sites), "facility_id", "left")
    keep = (
        F.col("measurement_timestamp").isNotNull()
        & F.col("energy_demand_mwh").isNotNull()
        & (F.col("energy_demand_mwh") >= 0)
        & F.col("facility_metro").isNotNull()
    )
    return keyed.withColumn("_keep", keep)


def demand_tier(value: Column) -> Column:
    return (
        F.when(value.isNull(), F.lit("unknown"))
        .when(value < DEMAND_TIER_LOW, F.lit("low"))
        .when(value <= DEMAND_TIER_HIGH, F.lit("medium"))
        .otherwise(F.lit("high"))
    )


def calendar_features(ts: Column) -> dict[str, Column]:
    hour = F.hour(ts)
    return {
        "measurement_date": F.to_date(ts),
        "measurement_year": F.year(ts),
        "measurement_month": F.month(ts),
        "measurement_day": F.dayofmonth(ts),
        "measurement_hour": hour,
        "day_of_week": weekday_name(ts),
        "is_weekend": F.coalesce(F.weekday(ts) >= 5, F.lit(False)),
        "is_peak_hour": F.coalesce(hour.between(PEAK_HOUR_FIRST, PEAK_HOUR_LAST), F.lit(False)),
    }


def silver_energy(bronze: DataFrame, sites: DataFrame, tie_cols: tuple[str, ...] = ("ingest_seq",)) -> DataFrame:
    """Clean, deduplicated, validated and enriched hourly demand (one row per hour, facility, region).

    ``demand_vs_daily_avg`` compares each kept value with the mean of all
    type-'D' values of its facility and calendar day, taken before dedup and
    validation, so re-deliveries and negative values weigh in that mean.
    """
    keyed = latest_per_key(demand_readings(bronze, tie_cols), sites, tie_cols)
    keyed = keyed.withColumn("measurement_date", F.to_date("measurement_timestamp"))
    day = Window.partitionBy("facility_id", "measurement_date")
    keyed = keyed.withColumn(
        "_day_mean", safe_ratio(exact_sum("_value_sum", day), F.sum("_value_count").over(day))
    )
    value, mean = F.col("energy_demand_mwh"), F.col("_day_mean")
    deviation = F.when(mean != 0, round_half_even(safe_ratio(value - mean, mean) * 100.0, 2))
    kept = keyed.withColumn("demand_vs_daily_avg", deviation).where("_keep")
    cal = calendar_features(F.col("measurement_timestamp"))
    cal.pop("measurement_date")
    out = kept.withColumns(cal).withColumn("demand_tier", demand_tier(value))
    if "ingest_seq" not in tie_cols:
        out = out.withColumn("ingest_seq", F.lit(None).cast("bigint"))
    return out.select(*SILVER_ENERGY_COLUMNS, *[c for c in tie_cols if c != "ingest_seq"])


def promotion_metrics(bronze: DataFrame, sites: DataFrame) -> DataFrame:
    """One-row account of a Silver energy promotion: read, nulled, deduplicated, dropped, kept."""
    keyed = latest_per_key(demand_readings(bronze), sites).select("_arrivals", "_value_count", "_keep", "measurement_timestamp")
    totals = keyed.agg(
        F.sum("_arrivals").alias("rows_in"),
        F.sum(F.col("_arrivals") - F.col("_value_count")).alias("null_values_after_cast"),
        F.sum(F.when(F.col("measurement_timestamp").isNull(), F.col("_arrivals"))).alias("null_timestamps_after_cast"),
        F.count(F.lit(1)).alias("_keys"),
        F.count_if("_keep").alias("rows_out"),
    )
    rows_in = F.coalesce(F.col("rows_in"), F.lit(0)).cast("bigint")
    return totals.select(
        rows_in.alias("rows_in"),
        F.coalesce("null_values_after_cast", F.lit(0)).cast("bigint").alias("null_values_after_cast"),
        F.coalesce("null_timestamps_after_cast", F.lit(0)).cast("bigint").alias("null_timestamps_after_cast"),
        (rows_in - F.col("_keys")).cast("bigint").alias("duplicates_removed"),
        (F.col("_keys") - F.col("rows_out")).cast("bigint").alias("invalid_dropped"),
        F.col("rows_out").cast("bigint").alias("rows_out"),
        round_half_even(safe_ratio(F.col("rows_out") * 100.0, F.col("rows_in")), 1).alias("retention_pct"),
    )


def first_n_per_region(bronze: DataFrame, n: int = 500) -> DataFrame:
    """The earliest ``n`` demand readings per requested region, by period then ingest_seq.

    Spark plans the ``rank <= n`` filter as a per-partition group limit, so
    each task keeps at most n rows per region before the shuffle and a hot
    region never reaches one task whole. For ``n`` above 1000, raise the
    session's ``spark.sql.optimizer.windowGroupLimitThreshold`` as well.
    """
    readings = bronze.where(F.col("eia_type") == "D").select(
        "eia_region", "ingest_seq", "eia_period", "eia_value", hour_period_ts("eia_period").alias("_ts")
    ).where(F.col("_ts").isNotNull())
    w = Window.partitionBy("eia_region").orderBy(F.col("_ts").asc(), F.col("ingest_seq").asc())
    return (
        readings.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("eia_region", F.col("rank").cast("int").alias("rank"), "ingest_seq", "eia_period", "eia_value")
    )


def revision_history(bronze: DataFrame) -> DataFrame:
    """Per region and hour: deliveries, distinct values, first/latest value and the spread."""
    readings = bronze.where(F.col("eia_type") == "D").select(
        "eia_region",
        hour_period_ts("eia_period").alias("measurement_timestamp"),
        number_from_text("eia_value").alias("v"),
        F.col("_ingestion_timestamp").try_cast("timestamp_ntz").alias("ing"),
        "ingest_seq",
    ).where(F.col("measurement_timestamp").isNotNull() & F.col("v").isNotNull())
    return (
        readings.groupBy("eia_region", "measurement_timestamp")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.count_distinct("v").alias("distinct_values"),
            F.min(F.struct(F.col("ing").isNull(), "ing", "ingest_seq", "v")).alias("_first"),
            F.max(F.struct("ing", -F.col("ingest_seq"), "v")).alias("_latest"),
            F.max("v").alias("_hi"),
            F.min("v").alias("_lo"),
        )
        .select(
            "eia_region",
            "measurement_timestamp",
            "arrivals",
            "distinct_values",
            F.col("_first.v").alias("first_value"),
            F.col("_latest.v").alias("latest_value"),
            (F.col("_hi") - F.col("_lo")).alias("value_spread"),
            (F.col("distinct_values") > 1).alias("revised"),
        )
    )
