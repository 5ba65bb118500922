"""Billing exports: Bronze rows and daily billed revenue."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.functions import exact_sum, iso_date, round_half_even, safe_ratio
from gridhouse.operators.capacity import csv_bronze, file_date
from gridhouse.settings import KWH_PER_MWH, USD_PER_KWH
from gridhouse.sources.schemas import BILLING_CSV_COLUMNS

FACILITY_MARGIN_COLUMNS = [
    "facility_id", "date", "revenue_usd", "energy_mwh", "energy_cost_usd", "margin_usd", "margin_pct",
]

SILVER_BILLING_COLUMNS = [
    "facility_id", "billing_date", "customer_id", "contract_type", "customer_name", "rack_count", "power_allocation_kw",
    "monthly_rate_usd", "daily_revenue_usd", "contract_start_date", "contract_end_date", "invoice_status",
    "facility_metro", "facility_region", "ingest_seq", "source_file",
]
_BILLING_KEY = ["facility_id", "billing_date", "customer_id", "contract_type"]


def billing_bronze(exports: DataFrame, as_of: datetime) -> DataFrame:
    return csv_bronze(exports, BILLING_CSV_COLUMNS, as_of)


def revenue_daily(exports: DataFrame) -> DataFrame:
    """Billed revenue per facility, billing day and contract type; repeated export rows count once."""
    lines = exports.select(*BILLING_CSV_COLUMNS).dropDuplicates(BILLING_CSV_COLUMNS)
    keyed = lines.withColumn("billing_day", iso_date("billing_date")).where(
        F.col("facility_id").isNotNull() & F.col("billing_day").isNotNull() & F.col("contract_type").isNotNull()
    )
    overdue = F.lower(F.trim(F.col("invoice_status"))) == "overdue"
    return keyed.groupBy("facility_id", "billing_day", "contract_type").agg(
        F.coalesce(exact_sum("daily_revenue_usd"), F.lit(0.0)).alias("revenue_usd"),
        F.coalesce(exact_sum(F.when(overdue, F.col("daily_revenue_usd"))), F.lit(0.0)).alias("overdue_revenue_usd"),
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("line_count"),
    ).select(
        "facility_id",
        F.col("billing_day").alias("billing_date"),
        "contract_type",
        "revenue_usd",
        "overdue_revenue_usd",
        "customers",
        "line_count",
    )


def facility_margin(exports: DataFrame, kpis: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily billed revenue against estimated energy cost per known facility.

    Revenue is the day's billed revenue over all contract types (repeated
    export rows once); energy cost prices the day's total grid demand booked
    to the facility with the flat energy rate. Both sides are keyed
    aggregates joined on (facility, day); a side without data stays NULL, and
    margin and margin % need both. Facilities outside the dimension are left out.
    """
    revenue = (
        revenue_daily(exports)
        .groupBy("facility_id", F.col("billing_date").alias("date"))
        .agg(exact_sum("revenue_usd").alias("revenue_usd"))
    )
    energy = kpis.select("facility_id", F.col("measurement_date").alias("date"), F.col("total_energy_mwh").alias("energy_mwh"))
    joined = revenue.join(energy, ["facility_id", "date"], "full_outer").join(
        sites.select("facility_id"), "facility_id", "left_semi"
    )
    cost = round_half_even(F.col("energy_mwh") * KWH_PER_MWH * USD_PER_KWH, 2)
    margin = round_half_even(F.col("revenue_usd") - F.col("energy_cost_usd"), 2)
    return (
        joined.withColumn("energy_cost_usd", cost)
        .withColumn("margin_usd", margin)
        .withColumn("margin_pct", round_half_even(safe_ratio(F.col("margin_usd") * 100.0, F.col("revenue_usd")), 2))
        .select(*FACILITY_MARGIN_COLUMNS)
    )


def silver_billing(exports: DataFrame, sites: DataFrame) -> DataFrame:
    """One typed row per facility, day, customer and contract type, from the newest file that has it.

    Rows without a facility, day or customer can't win a key that is kept, so they go before the shuffle; re-exported
    rows then collapse map-side. Facilities missing from ``sites`` stay, without metro and region.
    """
    typed = exports.withColumns(
        {
            **{c: iso_date(c) for c in ("billing_date", "contract_start_date", "contract_end_date")},
            "customer_name": F.trim("customer_name"),
            "invoice_status": F.lower(F.trim("invoice_status")),
        }
    ).where("facility_id is not null and billing_date is not null and customer_id is not null")
    carried = [c for c in SILVER_BILLING_COLUMNS if c not in (*_BILLING_KEY, "facility_metro", "facility_region")]
    newest = F.max_by(F.struct(*carried), F.struct(file_date(F.col("source_file")), -F.col("ingest_seq")))
    kept = typed.groupBy(*_BILLING_KEY).agg(newest.alias("_row")).select(*_BILLING_KEY, "_row.*")
    places = sites.select("facility_id", F.col("metro").alias("facility_metro"), "facility_region")
    return kept.join(places, "facility_id", "left").select(*SILVER_BILLING_COLUMNS)


def customer_energy_cost(billing: DataFrame, kpis: DataFrame) -> DataFrame:
    """Each facility's daily energy shared among its customers by allocated power, with its cost, per month.

    The parts of a facility-day add up to its energy. Days without energy or without allocated power give nothing.
    """
    power = F.col("power_allocation_kw")
    parts = (
        billing.where((power > 0) & ~F.isnan(power))
        .groupBy("facility_id", F.col("billing_date").alias("measurement_date"), "customer_id")
        .agg(F.sum(power).alias("_part"))
    )
    days = parts.groupBy("facility_id", "measurement_date").agg(F.sum("_part").alias("_whole"))
    energy = kpis.select("facility_id", "measurement_date", "total_energy_mwh").where("total_energy_mwh is not null")
    shared = parts.join(days.join(energy, ["facility_id", "measurement_date"]), ["facility_id", "measurement_date"])
    month = F.make_date(F.year("measurement_date"), F.month("measurement_date"), F.lit(1)).alias("month")
    monthly = shared.groupBy("facility_id", "customer_id", month).agg(
        F.sum(F.col("total_energy_mwh") * (F.col("_part") / F.col("_whole"))).alias("energy_mwh"), F.count("*").alias("billed_days")
    )
    cost = F.col("energy_mwh") * KWH_PER_MWH * USD_PER_KWH
    return monthly.select("facility_id", "customer_id", "month", "energy_mwh", cost.alias("energy_cost_usd"), "billed_days")


def customer_sla_exposure(billing: DataFrame, capacity_days: DataFrame) -> DataFrame:
    """Each customer's monthly revenue, and how much of it fell on days when the facility was at risk or not measured.

    ``capacity_days`` has one row per facility and day with its SLA tier. Null and NaN revenue counts as none.
    """
    tiers = capacity_days.select("facility_id", F.col("report_date").alias("billing_date"), "sla_tier")
    tier = F.coalesce("sla_tier", F.lit("unknown"))
    revenue = F.when(~F.isnan("daily_revenue_usd"), F.col("daily_revenue_usd"))
    total = lambda c: F.coalesce(exact_sum(c), F.lit(0.0))
    month = F.make_date(F.year("billing_date"), F.month("billing_date"), F.lit(1)).alias("month")
    return billing.join(tiers, ["facility_id", "billing_date"], "left").groupBy("customer_id", month).agg(
        total(revenue).alias("revenue_usd"),
        total(F.when(tier == "at_risk", revenue)).alias("at_risk_revenue_usd"),
        total(F.when(tier == "unknown", revenue)).alias("unmeasured_revenue_usd"),
        F.count_distinct(F.when(tier == "at_risk", F.col("billing_date"))).alias("at_risk_days"),
    )
