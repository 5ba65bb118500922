"""The facility dimension. Joins with it carry no hint: Spark broadcasts it while its bytes allow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def facility_lookup(sites: DataFrame) -> DataFrame:
    """facility_id -> facility_metro, facility_region (ids compared exactly)."""
    return sites.select(
        "facility_id",
        F.col("metro").alias("facility_metro"),
        "facility_region",
    )


def grid_region_lookup(sites: DataFrame) -> DataFrame:
    """Grid region code -> the facility its demand is booked to."""
    return sites.where(F.col("grid_code").isNotNull()).select(
        F.col("grid_code").alias("eia_region"), F.col("facility_id").alias("mapped_facility_id")
    )


def with_facility(df: DataFrame, sites: DataFrame, how: str = "left") -> DataFrame:
    """Add facility_metro and facility_region by exact facility_id."""
    return df.join(facility_lookup(sites), "facility_id", how)


def unknown_facilities(df: DataFrame, sites: DataFrame, source_table: str) -> DataFrame:
    """Facility ids of ``df`` (NULL included) with no exactly equal sites row, with row counts."""
    known = sites.select(F.col("facility_id").alias("_known_id"))
    counted = df.groupBy("facility_id").agg(F.count(F.lit(1)).alias("row_count"))
    return (
        counted.join(known, counted["facility_id"] == known["_known_id"], "left_anti")
        .select(F.lit(source_table).alias("source_table"), "facility_id", "row_count")
    )
