"""Accounts of Silver energy: its past states, what became of every Bronze row, and hours without a reading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.functions import hour_period_ts, number_from_text
from gridhouse.operators.energy import demand_readings, latest_per_key

HISTORY_COLUMNS = [
    "ingest_seq", "measurement_timestamp", "facility_id", "source_region", "energy_demand_mwh",
    "bronze_batch_id", "valid_from", "valid_to",
]
_KEY = ["measurement_timestamp", "facility_id", "source_region"]


def energy_history(bronze: DataFrame, sites: DataFrame) -> DataFrame:
    """Every state that a Silver energy row ever had, with the time it held: from ``valid_from`` until ``valid_to``.

    A delivery holds until its key's next one; a null ``valid_from`` is earlier than any time, a null ``valid_to``
    means that it holds today. A delivery without a usable value only ends the one before it. Keys that can't give
    a row (no hour, unknown facility) go before the shuffle, and deliveries at one time collapse map-side, so a
    window holds one row per fetch of one hour.
    """
    readings = demand_readings(bronze).where("measurement_timestamp is not null").join(sites.select("facility_id"), "facility_id", "left_semi")
    first = F.min_by(F.struct("energy_demand_mwh", "bronze_batch_id", "ingest_seq"), "ingest_seq").alias("_row")
    deliveries = readings.groupBy(*_KEY, F.col("bronze_ingestion_timestamp").alias("valid_from")).agg(first)
    following = F.lead("valid_from").over(Window.partitionBy(*_KEY).orderBy(F.col("valid_from").asc_nulls_first()))
    return deliveries.withColumn("valid_to", following).select("*", "_row.*").where("energy_demand_mwh >= 0").select(*HISTORY_COLUMNS)


def energy_as_of(history: DataFrame, known_at) -> DataFrame:
    """The rows of ``energy_history`` that held at the time ``known_at`` (a TIMESTAMP_NTZ column or value)."""
    at = F.lit(known_at)
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def promotion_outcomes(bronze: DataFrame, sites: DataFrame) -> DataFrame:
    """What became of each Bronze row: quarantined, not_demand, superseded (by ``kept_ingest_seq``), invalid or promoted.

    Rows that passed the quality flag compete for their hour, facility and region. The winners come from an
    aggregation with map-side combining and are joined back, so the many rows of a key without an hour can be split.
    """
    passed = F.coalesce("_is_valid", F.lit(False))
    winners = latest_per_key(demand_readings(bronze.where(passed)), sites).select(*[F.col(c).alias(f"_{c}") for c in _KEY], F.col("ingest_seq").alias("_kept"), "_keep")
    rows = bronze.select(
        "ingest_seq", passed.alias("_passed"), F.col("eia_type").eqNullSafe("D").alias("_demand"),
        hour_period_ts("eia_period").alias("measurement_timestamp"), "facility_id", F.col("eia_region").alias("source_region"),
    )
    same = F.col("_passed") & F.col("_demand")
    for c in _KEY:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    outcome = (
        F.when(~F.col("_passed"), "quarantined")
        .when(~F.col("_demand"), "not_demand")
        .when(F.col("ingest_seq") != F.col("_kept"), "superseded")
        .when(F.col("_keep"), "promoted")
        .otherwise("invalid")
    )
    return rows.join(winners, same, "left").select("ingest_seq", outcome.alias("outcome"), "_kept").select(
        "ingest_seq", "outcome", F.when(F.col("outcome") == "superseded", F.col("_kept")).alias("kept_ingest_seq")
    )


def demand_gaps(bronze: DataFrame) -> DataFrame:
    """Unbroken runs of hours without a usable demand reading, between a region's first and last hour that has one.

    Each hour looks back to the last covered hour of its month; the first hours of a month take it from a summary
    of one row per region and month. So no task lists a region's whole history, and hours that nothing was
    delivered for are counted, never made.
    """
    usable = F.coalesce(number_from_text("eia_value") >= 0, F.lit(False))
    hours = (
        bronze.where("eia_type = 'D'")
        .select("eia_region", hour_period_ts("eia_period").alias("hour"), usable.alias("covered"))
        .where("hour is not null")
        .groupBy("eia_region", "hour")
        .agg(F.max("covered").alias("covered"))
        .withColumn("month", F.make_date(F.year("hour"), F.month("hour"), F.lit(1)))
    )
    covered_hour = F.when(F.col("covered"), F.col("hour"))
    earlier = Window.partitionBy("eia_region").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = hours.groupBy("eia_region", "month").agg(F.max(covered_hour).alias("last")).select("eia_region", "month", F.max("last").over(earlier).alias("carried"))
    within = Window.partitionBy("eia_region", "month").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    placed = hours.withColumn("before", F.max(covered_hour).over(within)).join(months, ["eia_region", "month"])
    runs = (
        placed.groupBy("eia_region", F.coalesce("before", "carried").alias("before"))
        .agg(F.min(covered_hour).alias("after"), F.count_if(~F.col("covered")).alias("unusable_hours"))
        .where("before is not null and after > before + interval 1 hour")
    )
    return runs.select(
        "eia_region",
        F.expr("before + interval 1 hour").alias("gap_start"),
        F.expr("after - interval 1 hour").alias("gap_end"),
        (F.timestamp_diff("HOUR", "before", "after") - 1).alias("missing_hours"),
        "unusable_hours",
    )
