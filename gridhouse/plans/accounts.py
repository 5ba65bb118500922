"""Jobs that account for energy and billing: past states, outcomes of a promotion, gaps, and costs per customer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridhouse.operators import billing, capacity, energy, energy_audit, gold
from gridhouse.operators.audit import with_silver_audit
from gridhouse.operators.quality import quarantine_split
from gridhouse.plans.checks import energy_quality_suite_job
from gridhouse.plans.layers import publish_silver_energy
from gridhouse.settings import DEFAULT_AS_OF
from gridhouse.sources.sinks import publish, read_published
from gridhouse.sources.tables import read_table
from gridhouse.sources.workspace import run_dir


def silver_energy_history_job(
    spark: SparkSession, source_dir: str, known_at: datetime | None = None, output_root: str | None = None
) -> DataFrame:
    """Write every state that Silver energy ever had; returns all, or those that held at ``known_at``."""
    root = output_root or run_dir(spark, "silver_energy_history")
    publish(energy_audit.energy_history(read_table(spark, source_dir, "grid_readings"), read_table(spark, source_dir, "sites")), root, "silver_energy_history")
    history = read_published(spark, root, "silver_energy_history")
    return history if known_at is None else energy_audit.energy_as_of(history, known_at)


def energy_promotion_audit_job(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, output_root: str | None = None
) -> DataFrame:
    """Report on Bronze quality, quarantine what failed, promote the rest, and say what became of every row."""
    root = output_root or run_dir(spark, "energy_promotion_audit")
    energy_quality_suite_job(spark, source_dir, as_of, root)
    bronze, sites = read_table(spark, source_dir, "grid_readings"), read_table(spark, source_dir, "sites")
    passed, failed = quarantine_split(bronze, as_of)
    publish(failed, root, "quarantine")
    publish_silver_energy(energy.silver_energy(passed, sites), root, as_of)
    publish(energy_audit.promotion_outcomes(bronze, sites), root, "promotion_outcomes")
    return read_published(spark, root, "promotion_outcomes")


def energy_gap_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of hours for which a grid region has no usable demand reading."""
    return energy_audit.demand_gaps(read_table(spark, source_dir, "grid_readings"))


def silver_billing_job(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, output_root: str | None = None
) -> DataFrame:
    """Promote billing exports to Silver and write the Silver table."""
    root = output_root or run_dir(spark, "silver_billing")
    silver = billing.silver_billing(read_table(spark, source_dir, "billing_exports"), read_table(spark, source_dir, "sites"))
    publish(with_silver_audit(silver, as_of), root, "silver_billing")
    return read_published(spark, root, "silver_billing").select(*billing.SILVER_BILLING_COLUMNS)


def customer_energy_cost_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grid energy and its estimated cost per customer and month."""
    sites = read_table(spark, source_dir, "sites")
    kpis = gold.facility_energy_kpis(energy.silver_energy(read_table(spark, source_dir, "grid_readings"), sites))
    return billing.customer_energy_cost(billing.silver_billing(read_table(spark, source_dir, "billing_exports"), sites), kpis)


def customer_sla_exposure_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed revenue per customer and month that fell on days below the facility's availability tiers."""
    sites = read_table(spark, source_dir, "sites")
    days = gold.capacity_summary(capacity.silver_capacity(read_table(spark, source_dir, "capacity_reports"), sites))
    return billing.customer_sla_exposure(billing.silver_billing(read_table(spark, source_dir, "billing_exports"), sites), days)
