"""Declared schemas of the landed feeds; reads never infer or merge schemas."""

from pyspark.sql.types import StructType

_DDL = {
    "sites": "facility_id string, metro string, facility_region string, grid_code string",
    "capacity_reports": (
        "ingest_seq bigint, source_file string, facility_id string, report_timestamp string, "
        "report_hour bigint, total_rack_units bigint, occupied_rack_units bigint, "
        "server_utilization_pct string, rack_type string, cooling_temp_celsius double, "
        "cooling_efficiency_pue string, active_servers bigint, failed_servers bigint, "
        "maintenance_servers bigint, network_throughput_gbps string, network_utilization_pct double, "
        "report_source string"
    ),
    "grid_readings": (
        "ingest_seq bigint, eia_period string, eia_respondent string, eia_respondent_name string, "
        "eia_type string, eia_type_name string, eia_value string, eia_value_units string, "
        "facility_id string, eia_region string, _ingestion_timestamp string, _source_system string, "
        "_source_endpoint string, _batch_id string, _is_valid boolean"
    ),
    "grid_pages": "page_id bigint, region string, requested_at timestamp_ntz, body string",
    "billing_exports": (
        "ingest_seq bigint, source_file string, facility_id string, billing_date string, "
        "customer_id string, customer_name string, contract_type string, rack_count bigint, "
        "power_allocation_kw double, monthly_rate_usd double, daily_revenue_usd double, "
        "contract_start_date string, contract_end_date string, invoice_status string, report_source string"
    ),
    "ticket_requests": "request_id bigint, received_at timestamp_ntz, body binary, signature string",
    "rfi_pages": "page_id bigint, company_id string, project_id string, polled_at timestamp_ntz, body string",
    "queue_messages": "message_id bigint, enqueued_at timestamp_ntz, body string",
    "event_pushes": "push_id bigint, received_at timestamp_ntz, body string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}

# Column order of the capacity and billing CSV exports (the business columns).
CAPACITY_CSV_COLUMNS = [
    "facility_id", "report_timestamp", "report_hour", "total_rack_units", "occupied_rack_units",
    "server_utilization_pct", "rack_type", "cooling_temp_celsius", "cooling_efficiency_pue",
    "active_servers", "failed_servers", "maintenance_servers", "network_throughput_gbps",
    "network_utilization_pct", "report_source",
]
BILLING_CSV_COLUMNS = [
    "facility_id", "billing_date", "customer_id", "customer_name", "contract_type", "rack_count",
    "power_allocation_kw", "monthly_rate_usd", "daily_revenue_usd", "contract_start_date",
    "contract_end_date", "invoice_status", "report_source",
]
ENERGY_BRONZE_COLUMNS = [
    "eia_period", "eia_respondent", "eia_respondent_name", "eia_type", "eia_type_name",
    "eia_value", "eia_value_units", "facility_id", "eia_region", "_ingestion_timestamp",
    "_source_system", "_source_endpoint", "_batch_id", "_is_valid",
]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(_DDL[name])


def known_tables() -> list[str]:
    return sorted(_DDL)
