"""The shared event store, polls of chosen projects, and ticket resolution times."""

import shutil
from datetime import datetime

import pytest

from gridhouse.operators.events import ticket_resolution_times
from gridhouse.plans import events
from gridhouse.sources.tables import read_table


def _counts(df):
    return {tuple(r)[:3]: r["total_records"] for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_feed_is_stored_whole_and_once(spark, data_root, out_dir, folder):
    source = f"{data_root}/{folder}"
    first = _counts(events.event_hub_run_job(spark, source, output_root=out_dir))
    own = {
        "webhook": events.ticket_webhook_ingest_job(spark, source).where("outcome = 'accepted'"),
        "poll": events.rfi_poll_to_queue_job(spark, source),
        "queue": events.queue_drain_to_bronze_job(spark, source),
        "push": events.event_push_ingest_job(spark, source),
    }
    expected = {(feed, r["source"], r["event_type"]): r["count"] for feed, df in own.items() for r in df.groupBy("source", "event_type").count().collect()}
    assert first == expected
    assert _counts(events.event_hub_run_job(spark, source, output_root=out_dir)) == expected
    # A stop before a micro-batch was marked as done: it runs again, over what it had written.
    for table in ("ticket_requests", "rfi_pages", "queue_messages", "event_pushes"):
        shutil.rmtree(f"{out_dir}/_checkpoints/{table}/commits")
    assert _counts(events.event_hub_run_job(spark, source, output_root=out_dir)) == expected


def test_only_asked_projects_are_polled(spark, data_root, out_dir):
    source = f"{data_root}/odd"
    pages = read_table(spark, source, "rfi_pages")
    everyone = sorted(r[0] for r in pages.select("project_id").distinct().collect())
    whole = events.rfi_project_poll_job(spark, source, tuple(everyone * 2), output_root=f"{out_dir}/all").collect()
    assert [len(whole), sum(r["pages"] for r in whole)] == [len(everyone), pages.count()]
    assert sum(r["queued_events"] for r in whole) == events.rfi_poll_to_queue_job(spark, source).count()
    some = events.rfi_project_poll_job(spark, source, (everyone[0], "none"), output_root=f"{out_dir}/some").collect()
    assert {tuple(r) for r in some} == {tuple(r) for r in whole if r["project_id"] == everyone[0]} | {("none", 0, 0, 0, 0)}
    queued = spark.read.parquet(f"{out_dir}/some/queue").count()
    assert queued == sum(r["queued_events"] for r in some)
    events.rfi_project_poll_job(spark, source, (everyone[0],), output_root=f"{out_dir}/some")
    assert spark.read.parquet(f"{out_dir}/some/queue").count() == queued


def test_first_resolution_counts(spark):
    # Made-up calls: resolved, reopened and closed again; delivered late and twice.
    calls = [
        (3, "1", "closed", "2026-05-01T08:00:00Z", "2026-05-03T08:00:00Z", "low"), (1, "1", "resolved", "2026-05-01T10:00:00+02:00", "2026-05-01T20:30:00Z", "high"),
        (2, "1", "open", "2026-05-01T08:00:00Z", "2026-05-02T08:00:00Z", "high"), (4, "1", "resolved", "2026-05-01T10:00:00+02:00", "2026-05-01T20:30:00Z", "high"),
        (5, "2", "Resolved", "never", "2026-05-01T08:00:00", "low"),
    ]
    rows = [(i, datetime(2026, 5, 9), "accepted", "ticket_updated", t, s, c, u, p, "g", "", "") for i, t, s, c, u, p in calls]
    rows.append((9, datetime(2026, 5, 9), "invalid_json", None, None, None, None, None, None, None, None, None))
    schema = "request_id long, received_at timestamp_ntz, outcome string, event_type string, ticket_id string, status string, created_at string, updated_at string, priority string, group_name string, subject string, agent_email string"
    got = sorted(map(tuple, ticket_resolution_times(spark.createDataFrame(rows, schema)).collect()))
    assert got == [("1", datetime(2026, 5, 1, 8), datetime(2026, 5, 1, 20, 30), 12.5, "low", "g"), ("2", None, None, None, "low", "g")]
