"""One Bronze event store fed by webhooks, RFI polls, the queue and pushes.

Every feed is a checkpointed stream. All that a micro-batch writes lies under the feed's and the batch's own partitions,
which a repeated micro-batch replaces: after a stop at any point the next run neither loses nor repeats an event.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.functions import ntz_literal
from gridhouse.operators import events as ev
from gridhouse.sources.workspace import path_exists
from gridhouse.streaming.runner import by_source, run_file_stream, write_batch_partition

EVENTS = "event_id string, source string, event_type string, payload string, feed string, source_group int, batch_id bigint"
_QUEUED = "page_id bigint, position int, body string, batch_id bigint"


def store_events(events: DataFrame, feed: str, event_id: Column, root: str, batch_id: int) -> None:
    """Write one micro-batch of a feed to the store; ``event_id`` tells its events apart within the feed."""
    rows = events.select(event_id.cast("string").alias("event_id"), "source", "event_type", "payload", F.lit(feed).alias("feed"))
    write_batch_partition(by_source(rows), f"{root}/bronze_events", batch_id, ["feed", "source_group"])


def stored_events(spark: SparkSession, root: str) -> DataFrame:
    """All events of the store; none before the first arrives."""
    path = f"{root}/bronze_events"
    return spark.createDataFrame([], EVENTS) if path_exists(spark, path) is False else spark.read.schema(EVENTS).parquet(path)


def drain_feeds(spark: SparkSession, landing: Callable[[str], str], root: str, secret: bytes | str, as_of: datetime) -> None:
    """Take in all that each feed has landed since the last run; ``landing`` gives the folder of a feed's table."""
    in_page = F.concat_ws(":", "page_id", "position")

    def webhooks(batch: DataFrame, batch_id: int) -> None:
        admitted = ev.admit_tickets(batch, secret)
        accepted = admitted.where("outcome = 'accepted'").withColumn("payload", F.col("raw_payload"))
        write_batch_partition(ev.ticket_envelopes(admitted, as_of), f"{root}/ticket_outbox", batch_id)
        write_batch_partition(admitted.where("outcome <> 'accepted'").select("request_id", "received_at", "outcome"), f"{root}/ticket_rejects", batch_id)
        store_events(accepted, "webhook", F.col("request_id"), root, batch_id)

    def polls(batch: DataFrame, batch_id: int) -> None:
        elements, rejects = ev.rfi_elements(batch)
        write_batch_partition(rejects, f"{root}/rfi_rejects", batch_id)
        messages = ev.rfi_queue_messages(ev.rfi_updates_in_lookback(elements), as_of)
        write_batch_partition(messages, f"{root}/rfi_queue", batch_id)
        if path_exists(spark, f"{root}/rfi_queue") is not False:
            queued = spark.read.schema(_QUEUED).parquet(f"{root}/rfi_queue").where(F.col("batch_id") == batch_id)
            events, _ = ev.queue_events(queued.withColumns({"message_id": in_page, "enqueued_at": ntz_literal(as_of)}))
            store_events(events, "poll", F.col("message_id"), root, batch_id)

    def queue(batch: DataFrame, batch_id: int) -> None:
        events, rejects = ev.queue_events(batch)
        write_batch_partition(rejects, f"{root}/queue_rejects", batch_id)
        store_events(events, "queue", F.col("message_id"), root, batch_id)

    def pushes(batch: DataFrame, batch_id: int) -> None:
        events, rejects = ev.push_events(batch)
        write_batch_partition(rejects, f"{root}/push_rejects", batch_id)
        store_events(events, "push", F.concat_ws(":", "push_id", "position"), root, batch_id)

    for table, handle in {"ticket_requests": webhooks, "rfi_pages": polls, "queue_messages": queue, "event_pushes": pushes}.items():
        run_file_stream(spark, landing(table), table, f"{root}/_checkpoints/{table}", handle)
