"""Streams over landed files equal the batch jobs, and restarts or replays add nothing."""

from pyspark.sql import functions as F

from gridhouse.operators import events as ev
from gridhouse.operators.capacity import capacity_bronze
from gridhouse.operators.pages import pages_to_bronze
from gridhouse.settings import DEFAULT_AS_OF
from gridhouse.sources.tables import read_table
from gridhouse.streaming import ingest
from gridhouse.streaming.runner import write_batch_partition


def _land(df, folder, part_col, parts):
    """Land each value of ``part_col`` as its own file set, in order, as an export would arrive."""
    for i, value in enumerate(parts):
        df.where(F.col(part_col) == value).coalesce(1).write.parquet(f"{folder}/part-{i:05d}")


def _landing_dirs(df, folder, part_col):
    return sorted(r[0] for r in df.select(part_col).distinct().collect())


def test_capacity_stream_equals_batch_and_resumes(spark, sf0001, out_dir):
    reports = read_table(spark, sf0001, "capacity_reports")
    files = _landing_dirs(reports, out_dir, "source_file")
    landing = f"{out_dir}/landing"
    _land(reports, landing, "source_file", files[:10])
    root = f"{out_dir}/bronze"
    ingest.capacity_export_stream(spark, f"{landing}/*", root, max_files_per_trigger=3)
    for i, value in enumerate(files[10:], start=10):
        reports.where(F.col("source_file") == value).coalesce(1).write.parquet(f"{landing}/part-{i:05d}")
    first = ingest.capacity_export_stream(spark, f"{landing}/*", root, max_files_per_trigger=7)
    again = ingest.capacity_export_stream(spark, f"{landing}/*", root, max_files_per_trigger=7)
    expected = capacity_bronze(reports, DEFAULT_AS_OF).select(*ingest.CAPACITY_STREAM_COLUMNS)
    assert first.count() == reports.count() == again.count()
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0


def test_replayed_batch_overwrites_only_itself(spark, out_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    path = f"{out_dir}/t"
    write_batch_partition(df, path, 0)
    write_batch_partition(df.limit(1), path, 1)
    write_batch_partition(df.limit(1), path, 1)
    assert spark.read.parquet(path).count() == 3


def test_page_stream_equals_batch(spark, sf0001, out_dir):
    pages = read_table(spark, sf0001, "grid_pages")
    sites = read_table(spark, sf0001, "sites")
    landing = f"{out_dir}/pages"
    ids = sorted(r[0] for r in pages.select("page_id").collect())
    for i in range(0, len(ids), 4):
        pages.where(F.col("page_id").isin(ids[i:i + 4])).coalesce(1).write.parquet(f"{landing}/p{i:05d}")
    got = ingest.energy_page_stream(spark, f"{landing}/*", sites, f"{out_dir}/out", max_files_per_trigger=2)
    expected = pages_to_bronze(pages, sites)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_queue_drain_stream_equals_batch(spark, sf0001, out_dir):
    messages = read_table(spark, sf0001, "queue_messages")
    landing = f"{out_dir}/queue"
    ids = sorted(r[0] for r in messages.select("message_id").collect())
    for i in range(0, len(ids), 10):
        messages.where(F.col("message_id").isin(ids[i:i + 10])).coalesce(1).write.parquet(f"{landing}/m{i:05d}")
    root = f"{out_dir}/drain"
    got = ingest.queue_drain_stream(spark, f"{landing}/*", root, max_files_per_trigger=1)
    got_again = ingest.queue_drain_stream(spark, f"{landing}/*", root, max_files_per_trigger=1)
    stored, _ = ev.queue_events(messages)
    assert got.count() == got_again.count() == stored.count()
    assert got.exceptAll(stored).count() == 0
    batch_ids = spark.read.parquet(f"{root}/bronze_events").select("batch_id").distinct().count()
    assert batch_ids > 1


def _land_in_chunks(df, key, folder, size):
    ids = sorted(r[0] for r in df.select(key).collect())
    for i in range(0, len(ids), size):
        df.where(F.col(key).isin(ids[i:i + size])).coalesce(1).write.parquet(f"{folder}/c{i:06d}")


def test_webhook_stream_equals_batch_and_restart_adds_nothing(spark, sf0001, out_dir):
    secret = "whk-demo-signing-secret-0417"
    requests = read_table(spark, sf0001, "ticket_requests")
    landing = f"{out_dir}/calls"
    _land_in_chunks(requests, "request_id", landing, 15)
    root = f"{out_dir}/hub"
    first = ingest.ticket_webhook_stream(spark, f"{landing}/*", secret, root, max_files_per_trigger=2)
    again = ingest.ticket_webhook_stream(spark, f"{landing}/*", secret, root, max_files_per_trigger=2)
    expected = ev.admit_tickets(requests, secret).select(*ev.TICKET_INGEST_COLUMNS)
    assert first.count() == again.count() == requests.count()
    assert first.exceptAll(expected).count() == 0
    outbox = spark.read.parquet(f"{root}/ticket_outbox")
    assert outbox.count() == expected.where("outcome = 'accepted'").count()
    assert outbox.select("request_id").distinct().count() == outbox.count()


def test_push_stream_equals_batch(spark, sf0001, out_dir):
    pushes = read_table(spark, sf0001, "event_pushes")
    landing = f"{out_dir}/pushes"
    _land_in_chunks(pushes, "push_id", landing, 10)
    root = f"{out_dir}/pushes_out"
    got = ingest.event_push_stream(spark, f"{landing}/*", root, max_files_per_trigger=2)
    again = ingest.event_push_stream(spark, f"{landing}/*", root, max_files_per_trigger=2)
    rows, _ = ev.push_events(pushes)
    assert got.count() == again.count() == rows.count()
    assert got.exceptAll(rows).count() == 0
