"""Streams over landed capacity exports, energy pages, ticket calls, queue messages and pushes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridhouse.operators import events as ev
from gridhouse.operators.capacity import capacity_bronze
from gridhouse.operators.pages import BRONZE_ENERGY_COLUMNS, page_rejects, pages_to_bronze
from gridhouse.settings import DEFAULT_AS_OF
from gridhouse.sources.schemas import CAPACITY_CSV_COLUMNS
from gridhouse.streaming.runner import by_source, read_batches, run_file_stream, write_batch_partition

CAPACITY_STREAM_COLUMNS = ["ingest_seq", *CAPACITY_CSV_COLUMNS, "_source_file", "_source_system", "_row_hash"]


def capacity_export_stream(
    spark: SparkSession, landing: str, root: str, as_of: datetime = DEFAULT_AS_OF, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append landed capacity export rows to Bronze capacity; resumable from ``root``'s checkpoint."""
    path = f"{root}/bronze_capacity"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(capacity_bronze(batch, as_of), path, batch_id)

    run_file_stream(spark, landing, "capacity_reports", f"{root}/_checkpoints/capacity", handle, max_files_per_trigger)
    return read_batches(spark, path, "capacity_reports", lambda rows: capacity_bronze(rows, as_of)).select(*CAPACITY_STREAM_COLUMNS)


def energy_page_stream(
    spark: SparkSession, landing: str, sites: DataFrame, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Turn landed energy pages into Bronze energy rows as they arrive; bad pages to rejects."""
    bronze_path = f"{root}/bronze_energy"
    rejects_path = f"{root}/bronze_energy_rejects"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(pages_to_bronze(batch, sites), bronze_path, batch_id)
        write_batch_partition(page_rejects(batch), rejects_path, batch_id)

    run_file_stream(spark, landing, "grid_pages", f"{root}/_checkpoints/pages", handle, max_files_per_trigger)
    return read_batches(spark, bronze_path, "grid_pages", lambda rows: pages_to_bronze(rows, sites)).select(*BRONZE_ENERGY_COLUMNS)


def ticket_webhook_stream(
    spark: SparkSession,
    landing: str,
    secret: bytes | str,
    root: str,
    as_of: datetime = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Admit landed webhook calls: accepted tickets to Bronze and the outbox, the rest to rejects."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        admitted = ev.admit_tickets(batch, secret)
        admitted.persist()
        try:
            write_batch_partition(admitted.select(*ev.TICKET_INGEST_COLUMNS), f"{root}/ticket_admissions", batch_id)
            write_batch_partition(ev.ticket_bronze_rows(admitted, as_of), f"{root}/bronze_tickets", batch_id)
            write_batch_partition(ev.ticket_envelopes(admitted, as_of), f"{root}/ticket_outbox", batch_id)
            rejected = admitted.where("outcome <> 'accepted'").select("request_id", "received_at", "outcome")
            write_batch_partition(rejected, f"{root}/ticket_rejects", batch_id)
        finally:
            admitted.unpersist()

    run_file_stream(spark, landing, "ticket_requests", f"{root}/_checkpoints/tickets", handle, max_files_per_trigger)
    admissions = read_batches(spark, f"{root}/ticket_admissions", "ticket_requests", lambda rows: ev.admit_tickets(rows, secret))
    return admissions.select(*ev.TICKET_INGEST_COLUMNS)


def queue_drain_stream(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain queue messages into Bronze by source and micro-batch; unparseable messages to rejects."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored, rejected = ev.queue_events(batch)
        write_batch_partition(by_source(stored), f"{root}/bronze_events", batch_id, ["source_group"])
        write_batch_partition(rejected, f"{root}/queue_rejects", batch_id)

    run_file_stream(spark, landing, "queue_messages", f"{root}/_checkpoints/queue", handle, max_files_per_trigger)
    events = read_batches(spark, f"{root}/bronze_events", "queue_messages", lambda rows: ev.queue_events(rows)[0])
    return events.select("message_id", "source", "event_type", "payload")


def event_push_stream(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unwrap landed event pushes into Bronze by each envelope's own source; bad pushes to rejects."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, rejected = ev.push_events(batch)
        write_batch_partition(by_source(rows), f"{root}/bronze_pushes", batch_id, ["source_group"])
        write_batch_partition(rejected, f"{root}/push_rejects", batch_id)

    run_file_stream(spark, landing, "event_pushes", f"{root}/_checkpoints/pushes", handle, max_files_per_trigger)
    return read_batches(spark, f"{root}/bronze_pushes", "event_pushes", lambda rows: ev.push_events(rows)[0]).select(
        "push_id", "position", "source", "event_type", "event_grid_type", "payload"
    )
