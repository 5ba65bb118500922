"""Accounts of energy and billing, against hand-made rows and plain-Python versions of the same rules."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridhouse.operators.billing import customer_energy_cost
from gridhouse.operators.energy import silver_energy
from gridhouse.operators.energy_audit import demand_gaps, energy_as_of, energy_history, promotion_outcomes
from gridhouse.plans import accounts
from gridhouse.sources.tables import read_table
from tests import factories

FOLDERS = ["sf0.01", "odd"]


def _hour(day: int, hour: int) -> datetime:
    return datetime(2026, 5, day, hour)


def _reading(day: int, hour: int, value, **more) -> dict:
    return {"eia_period": f"2026-05-{day:02d}T{hour:02d}", "eia_value": value, **more}


def test_gap_between_covered_hours(spark):
    rows = [_reading(1, 1, "5"), _reading(1, 2, "0"), _reading(1, 4, "n/a"), _reading(1, 5, "7"), _reading(1, 6, "-1"), _reading(1, 4, "1", eia_type="NG")]
    rows += [_reading(1, 1, "x", eia_region="CAR"), {"eia_period": "2026-03-31T22", "eia_value": "1", "eia_region": "NW"}, _reading(1, 1, "1", eia_region="NW")]
    got = sorted(map(tuple, demand_gaps(factories.grid(spark, rows)).collect()))
    april = (datetime(2026, 5, 1, 0) - datetime(2026, 3, 31, 22)).days * 24 + 2
    assert got == [("NW", datetime(2026, 3, 31, 23), _hour(1, 0), april, 0), ("TEX", _hour(1, 3), _hour(1, 4), 2, 1)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_gaps_equal_a_walk_over_all_hours(spark, data_root, folder):
    readings = read_table(spark, f"{data_root}/{folder}", "grid_readings")
    covered, seen = defaultdict(set), defaultdict(set)
    for region, period, value in readings.where("eia_type = 'D'").select("eia_region", "eia_period", "eia_value").collect():
        try:
            hour = datetime.strptime(period or "", "%Y-%m-%dT%H")
        except ValueError:
            continue
        seen[region].add(hour)
        if value and value.replace(".", "", 1).isdigit():
            covered[region].add(hour)
    expected = []
    for region, hours in covered.items():
        hour, run = min(hours), []
        while hour <= max(hours):
            if hour not in hours:
                run.append(hour)
            elif run:
                expected.append((region, run[0], run[-1], len(run), len(seen[region].intersection(run))))
                run = []
            hour += timedelta(hours=1)
    assert sorted(map(tuple, demand_gaps(readings).collect())) == sorted(expected)


def test_each_row_has_its_outcome(spark):
    late = {"_ingestion_timestamp": "2026-05-07T00:00:00"}
    rows = [
        _reading(1, 1, "5"), _reading(1, 1, "6", **late), _reading(1, 1, None, _is_valid=False, _ingestion_timestamp="2026-05-09T00:00:00"),
        _reading(1, 2, "1", eia_type="NG"), _reading(1, 3, "-4"), _reading(1, 4, "1", facility_id="XXX-1"), _reading(1, 5, "1", _is_valid=None),
        {"eia_period": "soon", "eia_value": "1"}, {"eia_period": None, "eia_value": "1"},
    ]
    got = {r[0]: (r[1], r[2]) for r in promotion_outcomes(factories.grid(spark, rows), factories.sites(spark)).collect()}
    assert got == {
        1: ("superseded", 2), 2: ("promoted", None), 3: ("quarantined", None), 4: ("not_demand", None), 5: ("invalid", None),
        6: ("invalid", None), 7: ("quarantined", None), 8: ("invalid", None), 9: ("superseded", 8),
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_shows_silver_as_it_stood(spark, data_root, folder):
    readings, sites = read_table(spark, f"{data_root}/{folder}", "grid_readings"), read_table(spark, f"{data_root}/{folder}", "sites")
    history = energy_history(readings, sites).persist()
    columns = ["measurement_timestamp", "facility_id", "source_region", "energy_demand_mwh", "ingest_seq"]
    state = lambda rows: {tuple(r) for r in rows.select(*columns).collect()}
    assert state(history.where("valid_to is null")) == state(silver_energy(readings, sites))
    delivered = F.col("_ingestion_timestamp").try_cast("timestamp_ntz")
    for known_at in (datetime(2026, 3, 20), datetime(2026, 5, 2, 12)):
        then = readings.where(delivered.isNull() | (delivered <= F.lit(known_at.isoformat(" ")).cast("timestamp_ntz")))
        assert state(energy_as_of(history, F.lit(known_at.isoformat(" ")).cast("timestamp_ntz"))) == state(silver_energy(then, sites))
    history.unpersist()


def _day(text):
    try:
        return date.fromisoformat(text) if text and len(text) == 10 else None
    except ValueError:
        return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_billing_row_of_the_newest_file_stands(spark, data_root, out_dir, folder):
    source = f"{data_root}/{folder}"
    best = {}
    for r in read_table(spark, source, "billing_exports").collect():
        key = (r["facility_id"], _day(r["billing_date"]), r["customer_id"], r["contract_type"])
        rank = (r["source_file"], -r["ingest_seq"])
        if None not in key[:3] and (key not in best or rank > best[key][0]):
            best[key] = rank, r
    metros = {r["facility_id"]: r["metro"] for r in read_table(spark, source, "sites").collect()}
    trimmed = lambda text: text if text is None else text.strip(" ")
    expected = {
        (*key, trimmed(r["customer_name"]), r["daily_revenue_usd"], _day(r["contract_end_date"]), (trimmed(r["invoice_status"]) or "").lower(), metros.get(key[0]), r["ingest_seq"])
        for key, (_, r) in best.items()
    }
    rows = accounts.silver_billing_job(spark, source, output_root=out_dir).collect()
    got = {(*r[:5], r["daily_revenue_usd"], r["contract_end_date"], r["invoice_status"] or "", r["facility_metro"], r["ingest_seq"]) for r in rows}
    assert len(rows) == len(expected) and got == expected


def test_energy_is_shared_by_allocated_power(spark):
    day, other = date(2026, 5, 1), date(2026, 5, 2)
    billing = [("A", day, "x", 4.0), ("A", day, "x", 6.0), ("A", day, "y", 20.0), ("A", day, "z", None), ("A", day, "z", float("nan")), ("A", day, "z", 0.0), ("A", other, "y", 1.0), ("B", day, "x", 1.0)]
    kpis = spark.createDataFrame([("A", day, 300.0), ("A", other, 5.0), ("C", day, 9.0)], "facility_id string, measurement_date date, total_energy_mwh double")
    table = spark.createDataFrame(billing, "facility_id string, billing_date date, customer_id string, power_allocation_kw double")
    got = {r["customer_id"]: tuple(r)[2:] for r in customer_energy_cost(table, kpis).collect()}
    assert got == {"x": (date(2026, 5, 1), pytest.approx(100), pytest.approx(8000), 1), "y": (date(2026, 5, 1), pytest.approx(205), pytest.approx(16400), 2)}
