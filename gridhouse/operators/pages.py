"""Landed energy API pages to Bronze energy rows.

Each page body is parsed once into a VARIANT; ``response.data`` is exploded
with its array positions, so one page of any size is one row until the
explode and a bad page never fails the run: it goes to the rejects.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.functions import jsondoc as J
from gridhouse.functions import hour_period_ts, ntz_literal
from gridhouse.functions.timefmt import compact_stamp, iso_micros_text
from gridhouse.operators.dimension import grid_region_lookup
from gridhouse.settings import ENERGY_SOURCE_ENDPOINT, ENERGY_SOURCE_SYSTEM
from gridhouse.sources.schemas import ENERGY_BRONZE_COLUMNS

BRONZE_ENERGY_COLUMNS = ["page_id", "position", *ENERGY_BRONZE_COLUMNS]

# Page record keys and the Bronze columns they land in.
RECORD_FIELDS = [
    ("period", "eia_period"),
    ("respondent", "eia_respondent"),
    ("respondent-name", "eia_respondent_name"),
    ("type", "eia_type"),
    ("type-name", "eia_type_name"),
    ("value", "eia_value"),
    ("value-units", "eia_value_units"),
]


def _parsed(pages: DataFrame) -> DataFrame:
    doc = J.parse(F.col("body"))
    return pages.withColumn("_doc", doc).withColumn(
        "_data", F.try_variant_get("_doc", "$.response.data", "array<variant>")
    )


def page_rejects(pages: DataFrame) -> DataFrame:
    """Pages that yield no rows, with the reason."""
    parsed = _parsed(pages).where(F.col("_data").isNull())
    reason = F.when(F.col("_doc").isNull(), F.lit("invalid_json")).otherwise(F.lit("missing_response_data"))
    return parsed.select("page_id", "region", "requested_at", reason.alias("reason"), "body")


def pages_to_bronze(
    pages: DataFrame,
    sites: DataFrame,
    as_of: datetime | None = None,
    days_back: int | None = None,
) -> DataFrame:
    """One Bronze row per type-'D' record of every good page, keyed by (page_id, position)."""
    parsed = _parsed(pages).where(F.col("_data").isNotNull())
    exploded = parsed.select(
        "page_id", "region", "requested_at", F.posexplode("_data").alias("position", "_rec")
    )
    fields = [F.try_variant_get("_rec", f"$['{key}']", "string").alias(col) for key, col in RECORD_FIELDS]
    rows = exploded.select("page_id", "position", "region", "requested_at", *fields).where(F.col("eia_type") == "D")
    if days_back is not None:
        if as_of is None:
            raise ValueError("days_back needs as_of")
        end = as_of.replace(minute=0, second=0, microsecond=0)
        start = (as_of - timedelta(days=days_back)).replace(minute=0, second=0, microsecond=0)
        rows = rows.where(hour_period_ts("eia_period").between(ntz_literal(start), ntz_literal(end)))
    mapped = rows.join(
        grid_region_lookup(sites), rows["region"] == F.col("eia_region"), "left"
    ).drop("eia_region")
    return mapped.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        *[col for _, col in RECORD_FIELDS],
        F.coalesce(F.col("mapped_facility_id"), F.concat(F.lit("UNKNOWN-"), F.col("region"))).alias("facility_id"),
        F.col("region").alias("eia_region"),
        iso_micros_text("requested_at").alias("_ingestion_timestamp"),
        F.lit(ENERGY_SOURCE_SYSTEM).alias("_source_system"),
        F.lit(ENERGY_SOURCE_ENDPOINT).alias("_source_endpoint"),
        F.concat(F.lit("eia_"), F.col("region"), F.lit("_"), compact_stamp("requested_at")).alias("_batch_id"),
        F.col("eia_value").isNotNull().alias("_is_valid"),
    )
