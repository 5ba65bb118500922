"""Open work per day and revenue at risk, against hand-made rows and a plain walk over all days."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from gridhouse.operators import open_work
from gridhouse.operators.billing import customer_sla_exposure
from gridhouse.operators.events import rfi_elements
from gridhouse.plans import accounts, events
from gridhouse.sources.tables import read_table

UPDATES = "work_type string, project string, item string, owner string, status string, updated_at timestamp_ntz, call long, position int"


def _walk(updates, first: date, last: date) -> set:
    """The state of every item on every day, looked up one by one."""
    history = defaultdict(list)
    for u in updates:
        history[u["work_type"], u["project"], u["item"]].append(u)
    found, day = defaultdict(list), first
    for item in history.values():
        item.sort(key=lambda u: (u["updated_at"], u["call"], u["position"]))
    while day <= last:
        midnight = datetime(day.year, day.month, day.day) + timedelta(days=1)
        for (work_type, _, _), item in history.items():
            past = [u for u in item if u["updated_at"] < midnight]
            if past and past[-1]["status"] not in ("resolved", "closed"):
                found[day, work_type, past[-1]["owner"]].append(past[-1]["updated_at"])
        day += timedelta(days=1)
    return {(*key, len(times), min(times)) for key, times in found.items()}


def test_reopened_and_moved_items(spark):
    at = lambda day, hour=0: datetime(2026, 3, day, hour)
    rows = [
        ("ticket", "", "1", "A", "open", datetime(2026, 2, 1), 1, 0), ("ticket", "", "1", "A", "resolved", at(2, 5), 2, 0), ("ticket", "", "1", "B", "open", at(4), 3, 0),
        ("ticket", "", "2", "A", "open", at(1, 3), 5, 0), ("ticket", "", "2", "A", "closed", at(1, 3), 4, 0), ("ticket", "", "2", "A", "closed", at(3, 23), 6, 0),
        ("ticket", "", "3", None, None, at(4, 1), 7, 0), ("rfi", "P", "1", "P", "Closed", at(4, 1), 7, 1), ("rfi", "P", "1", "P", "closed", at(9), 8, 1),
    ]
    result = open_work.open_work_daily(spark.createDataFrame(rows, UPDATES), date(2026, 3, 1), date(2026, 3, 4)).collect()
    days = {(r["day"].day, r["work_type"], r["owner"]): (r["open_items"], r["oldest_update"]) for r in result}
    assert days == {
        (1, "ticket", "A"): (2, datetime(2026, 2, 1)), (2, "ticket", "A"): (1, at(1, 3)),
        (4, "ticket", "B"): (1, at(4)), (4, "ticket", None): (1, at(4, 1)), (4, "rfi", "P"): (1, at(4, 1)),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_open_work_equals_a_walk_over_all_days(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    updates = open_work.work_updates(events.admitted_tickets(spark, source), rfi_elements(read_table(spark, source, "rfi_pages"))[0]).collect()
    first, last = date(2026, 4, 20), date(2026, 5, 31)
    assert {tuple(r) for r in events.open_work_daily_job(spark, source, first, last).collect()} == _walk(updates, first, last) != set()


def test_revenue_at_risk(spark):
    days = [date(2026, 5, k) for k in (1, 2, 3, 4)]
    bills = [("F", days[0], "c", 100.0), ("F", days[1], "c", 100.0), ("F", days[2], "c", 40.0), ("F", days[1], "n", float("nan")), ("F", days[3], "u", 7.0), ("F", date(2026, 6, 1), "c", None)]
    tiers = [("F", days[0], "gold"), ("F", days[1], "at_risk"), ("F", days[3], "unknown"), ("G", days[2], "at_risk")]
    got = customer_sla_exposure(
        spark.createDataFrame(bills, "facility_id string, billing_date date, customer_id string, daily_revenue_usd double"),
        spark.createDataFrame(tiers, "facility_id string, report_date date, sla_tier string"),
    )
    may, june = date(2026, 5, 1), date(2026, 6, 1)
    assert {tuple(r) for r in got.collect()} == {("c", may, 240.0, 100.0, 40.0, 1), ("n", may, 0.0, 0.0, 0.0, 1), ("u", may, 7.0, 0.0, 7.0, 0), ("c", june, 0.0, 0.0, 0.0, 0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exposure_adds_up_to_billed_revenue(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    whole = accounts.silver_billing_job(spark, source).where("not isnan(daily_revenue_usd)").selectExpr("sum(daily_revenue_usd)").first()[0]
    parts = accounts.customer_sla_exposure_job(spark, source).selectExpr("sum(revenue_usd)").first()[0]
    assert parts == pytest.approx(whole)
