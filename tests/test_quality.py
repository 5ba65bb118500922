from datetime import datetime

from gridhouse.operators import quality
from tests import factories as fx

AS_OF = datetime(2026, 6, 1)


def _report(result):
    return {r["check_name"]: r for r in result.report.collect()}


def test_energy_suite_counts_cells_rows_and_ages(spark):
    rows = [
        {"eia_period": None, "eia_value": None, "_ingestion_timestamp": "2026-05-31T00:00:00.000000"},  # 24 h old
        {"eia_period": "2026-05-30T01", "eia_value": "5", "_ingestion_timestamp": "2026-05-30T23:00:00.000000"},  # 25 h
        {"eia_period": "2026-05-30T02", "eia_value": "5", "_ingestion_timestamp": "2026-05-30T22:30:00.000000"},  # 25.5 h
        {"eia_period": "2026-05-30T03", "eia_value": "5", "_ingestion_timestamp": "not a time"},
        {"eia_period": "2026-05-30T04", "eia_value": "-1", "facility_id": "NYC-01"},
        {"eia_period": "2026-05-30T04", "eia_value": "100001", "facility_id": "NYC-01"},
        {"eia_period": "2026-05-30T04", "eia_value": "n/a", "facility_id": "NYC-01"},
        {"eia_period": "2026-05-30T05", "eia_value": "NaN", "facility_id": None},
    ]
    rep = _report(quality.energy_quality_suite(fx.grid(spark, rows), fx.sites(spark), AS_OF))
    assert rep["no_null_critical_columns"]["records_failed"] == 3
    assert rep["value_range_eia_value"]["records_failed"] == 2
    assert rep["no_duplicate_records"]["records_failed"] == 3
    assert rep["valid_facility_ids"]["records_failed"] == 4
    assert rep["timestamp_freshness"]["records_failed"] == 5
    assert {r["total_checks"] for r in rep.values()} == {5}
    assert {r["passed_checks"] for r in rep.values()} == {0}
    assert not any(r["overall_passed"] for r in rep.values())


def test_energy_suite_passes_on_clean_rows(spark):
    rows = [{"eia_period": "2026-05-31T10", "eia_value": "5", "_ingestion_timestamp": "2026-05-31T20:00:00.000000"}]
    rep = _report(quality.energy_quality_suite(fx.grid(spark, rows), fx.sites(spark), AS_OF))
    assert all(r["passed"] for r in rep.values())
    assert {r["overall_passed"] for r in rep.values()} == {True}
    assert {r["passed_checks"] for r in rep.values()} == {5}


def test_duplicate_key_counts_every_row(spark):
    rows = [{"eia_period": "2026-05-31T10", "eia_value": "5"}] * 3
    rep = _report(quality.energy_quality_suite(fx.grid(spark, rows), fx.sites(spark), AS_OF))
    assert rep["no_duplicate_records"]["records_failed"] == 3


def test_suite_details_list_offenders(spark):
    rows = [{"facility_id": "NYC-01", "eia_period": "2026-05-31T10", "eia_value": "5"}, {"facility_id": None, "eia_value": None}]
    res = quality.energy_quality_suite(fx.grid(spark, rows), fx.sites(spark), AS_OF)
    details = {(r["check_name"], r["item"]): r["count"] for r in res.details.collect()}
    assert details[("valid_facility_ids", "NYC-01")] == 1
    assert details[("valid_facility_ids", None)] == 1
    assert details[("no_null_critical_columns", "eia_value")] == 1


def test_capacity_suite(spark):
    rows = [
        {"report_timestamp": "2026-05-05T01:00:00", "server_utilization_pct": ""},
        {"report_timestamp": None, "server_utilization_pct": "101"},
        {"report_timestamp": "2026-05-05T01:00:00", "server_utilization_pct": "-1", "facility_id": "dal-01"},
        {"report_timestamp": "2026-05-05T01:00:00", "server_utilization_pct": "-1", "facility_id": "dal-01"},
    ]
    rep = _report(quality.capacity_quality_suite(fx.capacity(spark, rows), fx.sites(spark)))
    assert rep["no_null_critical_columns"]["records_failed"] == 1
    assert rep["value_range_server_utilization_pct"]["records_failed"] == 3
    assert rep["no_duplicate_records"]["records_failed"] == 2
    assert rep["valid_facility_ids"]["records_failed"] == 2
    assert {r["total_checks"] for r in rep.values()} == {4}


def test_quarantine_split_is_a_partition_of_the_input(spark):
    rows = [{"_is_valid": True}, {"_is_valid": False}, {"_is_valid": None}]
    df = fx.grid(spark, rows)
    clean, failed = quality.quarantine_split(df, AS_OF)
    assert [r["ingest_seq"] for r in clean.collect()] == [1]
    got = failed.collect()
    assert sorted(r["ingest_seq"] for r in got) == [2, 3]
    assert {r["_quarantine_reason"] for r in got} == {"failed_bronze_quality_check"}
    assert {r["_quarantine_timestamp"] for r in got} == {AS_OF}


def test_quarantine_without_flag_keeps_everything(spark):
    df = fx.grid(spark, [{}, {}]).drop("_is_valid")
    clean, failed = quality.quarantine_split(df, AS_OF)
    assert clean.count() == 2 and failed.count() == 0
