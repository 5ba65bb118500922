from datetime import date

import pytest
from gridhouse.operators import energy as energy_ops
from tests import factories as fx


def _silver(spark, rows):
    return energy_ops.silver_energy(fx.grid(spark, rows), fx.sites(spark))


def test_newest_delivery_wins_and_daily_mean_counts_duplicates(spark):
    rows = [
        {"eia_period": "2026-05-05T07", "eia_value": "100", "_ingestion_timestamp": "2026-05-06T00:00:00.000000"},
        {"eia_period": "2026-05-05T07", "eia_value": "300", "_ingestion_timestamp": "2026-05-07T00:00:00.000000"},
    ]
    out = _silver(spark, rows).collect()
    assert len(out) == 1
    assert out[0]["energy_demand_mwh"] == 300.0
    assert out[0]["demand_vs_daily_avg"] == 50.0


def test_newer_null_value_removes_the_key(spark):
    rows = [
        {"eia_period": "2026-05-05T07", "eia_value": "100", "_ingestion_timestamp": "2026-05-06T00:00:00.000000"},
        {"eia_period": "2026-05-05T07", "eia_value": None, "_ingestion_timestamp": "2026-05-07T00:00:00.000000"},
    ]
    assert _silver(spark, rows).count() == 0


def test_ties_on_ingestion_go_to_smallest_ingest_seq(spark):
    rows = [
        {"eia_period": "2026-05-05T07", "eia_value": "100"},
        {"eia_period": "2026-05-05T07", "eia_value": "200"},
    ]
    out = _silver(spark, rows).collect()
    assert [r["ingest_seq"] for r in out] == [1]


def test_validity_rules(spark):
    rows = [
        {"eia_period": "2026-05-05T01", "eia_value": "-1"},
        {"eia_period": "2026-05-05T02", "eia_value": "0"},
        {"eia_period": "2026-05-05T03", "eia_value": "150000"},
        {"eia_period": "bad", "eia_value": "10"},
        {"eia_period": "2026-05-05T04", "eia_value": "10", "facility_id": "UNKNOWN-XKR", "eia_region": "XKR"},
        {"eia_period": "2026-05-05T05", "eia_value": "10", "eia_type": "NG"},
    ]
    got = sorted(r["energy_demand_mwh"] for r in _silver(spark, rows).collect())
    assert got == [0.0, 150000.0]


def test_calendar_and_tiers(spark):
    rows = [
        {"eia_period": "2026-05-09T08", "eia_value": "4999"},
        {"eia_period": "2026-05-09T09", "eia_value": "5000"},
        {"eia_period": "2026-05-09T18", "eia_value": "15000"},
        {"eia_period": "2026-05-09T19", "eia_value": "15001"},
    ]
    out = {r["measurement_hour"]: r for r in _silver(spark, rows).collect()}
    assert [out[h]["is_peak_hour"] for h in (8, 9, 18, 19)] == [False, True, True, False]
    assert [out[h]["demand_tier"] for h in (8, 9, 18, 19)] == ["low", "medium", "medium", "high"]
    assert out[8]["day_of_week"] == "Saturday" and out[8]["is_weekend"] is True
    assert out[8]["facility_metro"] == "Dallas"


def test_approximate_profile_is_exact_for_small_counts(spark, sf001):
    from gridhouse.plans import checks

    exact = {r["table_name"]: r for r in checks.ingest_profile_job(spark, sf001).collect()}
    approx = {r["table_name"]: r for r in checks.ingest_profile_approx_job(spark, sf001).collect()}
    assert exact == approx
