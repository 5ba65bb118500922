"""Small hand-made input tables for the tests (made up for the tests, not real readings)."""

from pyspark.sql import DataFrame, SparkSession

from gridhouse.sources.schemas import schema_of

_GRID_DEFAULTS = {
    "eia_respondent": "TEX", "eia_respondent_name": "Test grid", "eia_type": "D", "eia_type_name": "Demand",
    "eia_value_units": "megawatthours", "facility_id": "DAL-01", "eia_region": "TEX",
    "_ingestion_timestamp": "2026-05-06T00:00:00.000000", "_source_system": "EIA_API",
    "_source_endpoint": "electricity/rto/region-data", "_batch_id": "eia_TEX_20260506_000000", "_is_valid": True,
}
_CAP_DEFAULTS = {
    "source_file": "server_capacity_20260505.csv", "facility_id": "DAL-01", "report_hour": 0,
    "total_rack_units": 1000, "occupied_rack_units": 500, "server_utilization_pct": "50.0",
    "rack_type": "blade", "cooling_temp_celsius": 20.0, "cooling_efficiency_pue": "1.6",
    "active_servers": 100, "failed_servers": 0, "maintenance_servers": 0,
    "network_throughput_gbps": "10.0", "network_utilization_pct": 40.0, "report_source": "DCIM_EXPORT",
}
SITES = [
    ("DAL-01", "Dallas", "South", "TEX"), ("DAL-02", "Dallas", "South", "MIDA"), ("ATL-01", "Atlanta", "South", "CAR"),
    ("CHI-01", "Chicago", "Midwest", "CENT"), ("SEA-01", "Seattle", "West", "NW"), ("NYC-01", "New York", "Northeast", None),
]


def _rows(spark: SparkSession, table: str, defaults: dict, rows: list[dict]) -> DataFrame:
    schema = schema_of(table)
    data = []
    for i, r in enumerate(rows, start=1):
        full = {"ingest_seq": i, **defaults, **r}
        data.append(tuple(full.get(f.name) for f in schema.fields))
    return spark.createDataFrame(data, schema)


def grid(spark, rows: list[dict]) -> DataFrame:
    return _rows(spark, "grid_readings", _GRID_DEFAULTS, rows)


def capacity(spark, rows: list[dict]) -> DataFrame:
    return _rows(spark, "capacity_reports", _CAP_DEFAULTS, rows)


def sites(spark) -> DataFrame:
    return spark.createDataFrame(SITES, schema_of("sites"))
