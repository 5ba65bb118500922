"""Event-hub jobs: webhooks, RFI polls, the queue, pushes, and the reads served from Bronze."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from gridhouse.operators import events as ev
from gridhouse.operators import open_work
from gridhouse.operators.ranking import drain_batches
from gridhouse.settings import DEFAULT_AS_OF, TICKET_SOURCE
from gridhouse.sources.sinks import latest_version, publish, read_published
from gridhouse.sources.tables import read_table
from gridhouse.sources.workspace import path_exists, run_dir
from gridhouse.streaming import event_hub
from gridhouse.streaming import ingest as streams
from gridhouse.streaming.runner import landed_table

# Signing secret of the ticket webhook; deployments pass their own.
WEBHOOK_SECRET = "whk-demo-signing-secret-0417"
DRAIN_RUN_SIZE = 100


def _root(spark: SparkSession, job: str, output_root: str | None) -> str:
    return output_root.rstrip("/") if output_root else run_dir(spark, job)


def admitted_tickets(spark: SparkSession, source_dir: str, secret: str = WEBHOOK_SECRET) -> DataFrame:
    return ev.admit_tickets(read_table(spark, source_dir, "ticket_requests"), secret)


def ticket_webhook_ingest_job(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    secret: str = WEBHOOK_SECRET,
    output_root: str | None = None,
) -> DataFrame:
    """Checkpointed stream over landed webhook calls; returns every call with its outcome."""
    root = _root(spark, "ticket_webhook_ingest", output_root)
    return streams.ticket_webhook_stream(spark, landed_table(source_dir, "ticket_requests"), secret, root, as_of)


def append_new_keys(df: DataFrame, path: str, keys: list[str]) -> int:
    """Append the rows of ``df`` whose keys the table at ``path`` does not hold yet; returns their count."""
    spark = df.sparkSession
    existing = None
    if path_exists(spark, path) is not False:
        try:
            existing = spark.read.parquet(path).select(*keys)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
    fresh = df if existing is None else df.join(existing, keys, "left_anti")
    fresh = fresh.withColumn("_appended", F.lit(True))
    observed = Observation("appended")
    fresh.observe(observed, F.count(F.lit(1)).alias("rows")).drop("_appended").write.mode("append").parquet(path)
    return int(observed.get["rows"])


def ticket_outbox_job(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    secret: str = WEBHOOK_SECRET,
    output_root: str | None = None,
) -> DataFrame:
    """Outbound envelopes of accepted ticket calls, appended once each to the outbox table."""
    envelopes = ev.ticket_envelopes(admitted_tickets(spark, source_dir, secret), as_of)
    path = f"{_root(spark, 'ticket_outbox', output_root)}/ticket_outbox"
    append_new_keys(envelopes, path, ["request_id"])
    return spark.read.parquet(path).select(*ev.ENVELOPE_COLUMNS)


def ticket_rejects_daily_job(spark: SparkSession, source_dir: str, secret: str = WEBHOOK_SECRET) -> DataFrame:
    """Webhook calls per receipt day and admission outcome."""
    return ev.rejects_daily(admitted_tickets(spark, source_dir, secret))


def publish_state(state: DataFrame, merged_keys: DataFrame, root: str, name: str) -> None:
    """Publish a state table and the keys of all rows merged into it as one version.

    Either both are visible or neither, so a run that stops in between is merged again, not lost.
    """
    rows = state.select(F.struct("*").alias("state"))
    keys = merged_keys.select(F.struct("*").alias("merged"))
    publish(rows.unionByName(keys, allowMissingColumns=True), root, name)


def read_state(spark: SparkSession, root: str, name: str) -> tuple[DataFrame | None, DataFrame | None]:
    """The latest state and merged keys of ``publish_state``; None for both before the first."""
    if latest_version(spark, root, name) is None:
        return None, None
    both = read_published(spark, root, name)
    return both.where("state is not null").select("state.*"), both.where("merged is not null").select("merged.*")


def upsert_ticket_state(root: str, admitted_batch: DataFrame) -> DataFrame:
    """Merge one batch of admitted calls into the ticket state under ``root``.

    Request ids already merged are skipped, so replaying a batch changes
    nothing; the merge itself is order-free (newest by time, then request id).
    """
    spark = admitted_batch.sparkSession
    state, seen = read_state(spark, root, "ticket_state")
    fresh = admitted_batch if seen is None else admitted_batch.join(seen, "request_id", "left_anti")
    fresh = fresh.where((F.col("outcome") == "accepted") & (F.col("event_type") == "ticket_updated"))
    merged = ev.merge_ticket_state(state, ev.ticket_state_parts(fresh))
    ids = fresh.select("request_id")
    publish_state(merged, ids if seen is None else seen.unionByName(ids), root, "ticket_state")
    return read_state(spark, root, "ticket_state")[0]


def ticket_latest_state_job(
    spark: SparkSession, source_dir: str, secret: str = WEBHOOK_SECRET, output_root: str | None = None
) -> DataFrame:
    """Current state per ticket, merged from all accepted update calls."""
    root = _root(spark, "ticket_latest_state", output_root)
    state = upsert_ticket_state(root, admitted_tickets(spark, source_dir, secret))
    return ev.ticket_state_view(state)


def ticket_resolution_times_job(spark: SparkSession, source_dir: str, secret: str = WEBHOOK_SECRET) -> DataFrame:
    """When each ticket was opened and first resolved."""
    return ev.ticket_resolution_times(admitted_tickets(spark, source_dir, secret))


def open_work_daily_job(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2026, 3, 1),
    last_day: date = date(2026, 5, 31),
    secret: str = WEBHOOK_SECRET,
) -> DataFrame:
    """How many tickets and RFIs stood open at the end of each day, per support group and project."""
    rfis, _ = ev.rfi_elements(read_table(spark, source_dir, "rfi_pages"))
    return open_work.open_work_daily(open_work.work_updates(admitted_tickets(spark, source_dir, secret), rfis), first_day, last_day)


def event_hub_run_job(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    secret: str = WEBHOOK_SECRET,
    output_root: str | None = None,
) -> DataFrame:
    """Take in what all four feeds landed since the last run, and count the events of the one store they share."""
    root = _root(spark, "event_hub_run", output_root)
    event_hub.drain_feeds(spark, lambda table: landed_table(source_dir, table), root, secret, as_of)
    return event_hub.stored_events(spark, root).groupBy("feed", "source", "event_type").agg(F.count("*").alias("total_records"))


def rfi_poll_to_queue_job(
    spark: SparkSession,
    source_dir: str,
    lookback_hours: float = 1.0,
    as_of: datetime = DEFAULT_AS_OF,
    output_root: str | None = None,
) -> DataFrame:
    """RFIs updated within each poll's lookback, appended to the queue as JSON messages."""
    rows, rejects = ev.rfi_elements(read_table(spark, source_dir, "rfi_pages"))
    recent = ev.rfi_updates_in_lookback(rows, lookback_hours)
    root = _root(spark, "rfi_poll_to_queue", output_root)
    publish(recent, root, "rfi_events")
    queued = read_published(spark, root, "rfi_events")
    queued_count = append_new_keys(ev.rfi_queue_messages(queued, as_of), f"{root}/queue", ["page_id", "position"])
    publish(rejects, root, "rfi_rejects")
    publish(
        spark.createDataFrame([(as_of, queued_count)], "as_of timestamp_ntz, messages_queued bigint"),
        root, "rfi_poll_report",
    )
    return queued.select(*ev.RFI_COLUMNS)


def rfi_project_poll_job(
    spark: SparkSession,
    source_dir: str,
    project_ids: tuple[str, ...] = ("PRJ-0000001", "PRJ-0000002", "PRJ-0009999"),
    lookback_hours: float = 1.0,
    as_of: datetime = DEFAULT_AS_OF,
    output_root: str | None = None,
) -> DataFrame:
    """Poll only the given projects: queue their updated RFIs, set bad pages aside, and count both per project.

    Only pages of these projects are read. Polling the same pages again queues nothing twice.
    """
    asked = sorted(set(project_ids))
    pages = read_table(spark, source_dir, "rfi_pages").where(F.col("project_id").isin(asked)).withColumn("asked_project", F.col("project_id"))
    root = _root(spark, "rfi_project_poll", output_root)
    rows, rejects = ev.rfi_elements(pages, carry=("asked_project",))
    publish(ev.rfi_updates_in_lookback(rows, lookback_hours), root, "rfi_events")
    publish(rejects, root, "rfi_rejects")
    queued, rejected = read_published(spark, root, "rfi_events"), read_published(spark, root, "rfi_rejects")
    append_new_keys(ev.rfi_queue_messages(queued, as_of), f"{root}/queue", ["page_id", "position"])

    projects = spark.createDataFrame([(p,) for p in asked], "project_id string")
    results = [
        pages.groupBy("project_id").agg(F.count("*").alias("pages")),
        rejected.groupBy("project_id").agg(F.count("*").alias("failed_pages")),
        queued.groupBy(F.col("asked_project").alias("project_id")).agg(
            F.count("*").alias("queued_events"), F.count_distinct(F.when(F.col("rfi_id") != "", F.col("rfi_id"))).alias("queued_rfis")
        ),
    ]
    for result in results:
        projects = projects.join(result, "project_id", "left")
    return projects.na.fill(0)


def upsert_rfi_state(root: str, rows: DataFrame) -> DataFrame:
    """Merge normalized RFI elements into the RFI state under ``root``.

    Elements already merged (by page_id and position) are skipped, so feeding
    the same pages twice changes nothing.
    """
    spark = rows.sparkSession
    state, seen = read_state(spark, root, "rfi_state")
    fresh = rows if seen is None else rows.join(seen, ["page_id", "position"], "left_anti")
    keys = fresh.select("page_id", "position")
    merged = ev.merge_rfi_state(state, ev.rfi_state_parts(fresh))
    publish_state(merged, keys if seen is None else seen.unionByName(keys), root, "rfi_state")
    return read_state(spark, root, "rfi_state")[0]


def rfi_latest_state_job(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Current state per project and RFI from every polled page, merged into the RFI state table."""
    rows, _ = ev.rfi_elements(read_table(spark, source_dir, "rfi_pages"))
    root = _root(spark, "rfi_latest_state", output_root)
    return ev.rfi_state_view(upsert_rfi_state(root, rows))


def queue_drain_to_bronze_job(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Checkpointed drain of the queue into Bronze by source; returns the stored rows."""
    root = _root(spark, "queue_drain_to_bronze", output_root)
    return streams.queue_drain_stream(spark, landed_table(source_dir, "queue_messages"), root)


def event_push_ingest_job(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Checkpointed unwrap of landed pushes into Bronze by source; returns the stored rows."""
    root = _root(spark, "event_push_ingest", output_root)
    return streams.event_push_stream(spark, landed_table(source_dir, "event_pushes"), root)


def drained_store(spark: SparkSession, source_dir: str, run_size: int = DRAIN_RUN_SIZE) -> DataFrame:
    """The Bronze event store of a queue drained in runs of ``run_size`` messages (run k = batch k)."""
    messages = drain_batches(read_table(spark, source_dir, "queue_messages"), "message_id", run_size)
    stored, _ = ev.queue_events(messages, carry=("batch",))
    return stored


def latest_batch_read_job(
    spark: SparkSession, source_dir: str, source: str = TICKET_SOURCE, limit: int = 50
) -> DataFrame:
    """The first ``limit`` rows of the newest batch holding ``source``, in message order."""
    rows = drained_store(spark, source_dir).where(F.col("source") == source)
    newest = rows.groupBy("source").agg(F.max("batch").alias("batch"))
    latest = rows.join(newest, ["source", "batch"])
    w = Window.partitionBy("source", "batch").orderBy("message_id")
    return (
        latest.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select(F.col("rank").cast("int").alias("rank"), "message_id", "source", "event_type", "payload")
    )


def source_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored records, batches and latest batch per source of the drained event store."""
    return drained_store(spark, source_dir).groupBy("source").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("batch").alias("batch_files"),
        F.max("batch").alias("latest_batch"),
    )


def ticket_events_unified_job(spark: SparkSession, source_dir: str, secret: str = WEBHOOK_SECRET) -> DataFrame:
    """Ticket events of the webhook, queue and push paths in one typed table."""
    queue_rows, _ = ev.queue_events(read_table(spark, source_dir, "queue_messages"))
    push_rows, _ = ev.push_events(read_table(spark, source_dir, "event_pushes"))
    return ev.unified_ticket_events(admitted_tickets(spark, source_dir, secret), queue_rows, push_rows)
