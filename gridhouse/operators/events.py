"""Support-ticket webhooks, construction RFI polls, the event queue and event pushes.

Every payload is handled as a row of a table (or a micro-batch of a
stream): admission, normalization, envelopes and unwrapping are column
expressions, so a malformed payload becomes a rejected row, never an error.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.functions import hmac_sha256_hex, iso_instant_utc, round_half_even, safe_ratio
from gridhouse.functions import jsondoc as J
from gridhouse.functions.hashing import stable_id
from gridhouse.settings import (
    ENVELOPE_DATA_VERSION,
    RFI_SOURCE,
    TICKET_EVENT_GRID_TYPE,
    TICKET_SOURCE,
    UNKNOWN_SOURCE,
)

TICKET_FIELDS = [
    "source", "event_type", "ticket_id", "subject", "status", "priority", "requester_email",
    "agent_email", "group_name", "created_at", "updated_at", "raw_payload",
]
TICKET_INGEST_COLUMNS = ["request_id", "outcome", *TICKET_FIELDS]
# Ticket keys read from the webhook body and the event fields they fill.
TICKET_PATHS = [
    ("subject", "$.ticket_subject"),
    ("status", "$.ticket_status"),
    ("priority", "$.ticket_priority"),
    ("requester_email", "$.requester.email"),
    ("agent_email", "$.agent.email"),
    ("group_name", "$.group.name"),
    ("created_at", "$.ticket_created_at"),
    ("updated_at", "$.ticket_updated_at"),
]
RFI_COLUMNS = [
    "page_id", "position", "source", "event_type", "company_id", "project_id", "rfi_id", "subject",
    "status", "created_by", "created_at", "updated_at",
]
# RFI keys of a poll page element and the event fields they fill.
RFI_PATHS = [
    ("project_id", "$.project_id"),
    ("rfi_id", "$.id"),
    ("subject", "$.subject"),
    ("status", "$.status"),
    ("created_by", "$.created_by.email"),
    ("created_at", "$.created_at"),
    ("updated_at", "$.updated_at"),
]
ENVELOPE_COLUMNS = ["request_id", "id", "eventType", "subject", "eventTime", "dataVersion", "data"]


def iso_utc_text(as_of: datetime) -> str:
    return as_of.strftime("%Y-%m-%dT%H:%M:%S") + "+00:00"


def admit_tickets(requests: DataFrame, secret: bytes | str) -> DataFrame:
    """Webhook admission and normalization: one row per request with its outcome.

    The signature is checked first (lower-case hex HMAC-SHA256 of the raw
    body; NULL or empty fails), then the body must be a JSON object. Accepted
    rows carry the normalized ticket; rejected rows keep NULL there.
    """
    text = F.col("body").cast("string")
    doc = J.parse(text)
    signed = F.coalesce(F.col("signature") == hmac_sha256_hex("body", secret), F.lit(False))
    outcome = (
        F.when(~signed, F.lit("invalid_signature"))
        .when(~J.is_object_text(text, doc), F.lit("invalid_json"))
        .otherwise(F.lit("accepted"))
    )
    staged = requests.select("request_id", "received_at", text.alias("_text"), doc.alias("_doc"), outcome.alias("outcome"))
    wrapped = J.value_at(F.col("_doc"), "$.freshdesk_webhook")
    ticket = F.when(F.schema_of_variant(wrapped).startswith("OBJECT"), wrapped).otherwise(F.col("_doc"))
    tid = J.value_at(ticket, "$.ticket_id")
    fields = {
        "source": F.lit(TICKET_SOURCE),
        "event_type": F.when(J.is_truthy(tid), F.lit("ticket_updated")).otherwise(F.lit("ticket_created")),
        "ticket_id": J.text_or_empty(ticket, "$.ticket_id"),
        **{name: J.text_or_empty(ticket, path) for name, path in TICKET_PATHS},
        "raw_payload": F.col("_text"),
    }
    accepted = F.col("outcome") == "accepted"
    return staged.select(
        "request_id",
        "received_at",
        "outcome",
        *[F.when(accepted, expr).alias(name) for name, expr in fields.items()],
    )


def ticket_envelopes(admitted: DataFrame, as_of: datetime) -> DataFrame:
    """One outbound envelope per accepted ticket call; ids derive from the request."""
    stamp = iso_utc_text(as_of)
    accepted = admitted.where(F.col("outcome") == "accepted")
    data = F.to_json(
        F.struct(
            "source", "event_type", F.lit(stamp).alias("ingested_at"), "ticket_id", "subject", "status",
            "priority", "requester_email", "agent_email", "group_name", "created_at", "updated_at", "raw_payload",
        )
    )
    return accepted.select(
        "request_id",
        stable_id(F.lit(TICKET_EVENT_GRID_TYPE), F.col("request_id")).alias("id"),
        F.lit(TICKET_EVENT_GRID_TYPE).alias("eventType"),
        F.concat(F.lit("tickets/"), F.col("ticket_id")).alias("subject"),
        F.lit(stamp).alias("eventTime"),
        F.lit(ENVELOPE_DATA_VERSION).alias("dataVersion"),
        data.alias("data"),
    )


def ticket_bronze_rows(admitted: DataFrame, as_of: datetime) -> DataFrame:
    """Accepted tickets as Bronze event rows with their ingestion stamp."""
    return admitted.where(F.col("outcome") == "accepted").select(
        "request_id", *TICKET_FIELDS, F.lit(iso_utc_text(as_of)).alias("ingested_at")
    )


def rejects_daily(admitted: DataFrame) -> DataFrame:
    """Calls per UTC receipt day and admission outcome, with each outcome's share of the day."""
    per_day = (
        admitted.withColumn("received_date", F.to_date("received_at"))
        .groupBy("received_date", "outcome")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    day = Window.partitionBy("received_date")
    share = round_half_even(safe_ratio(F.col("calls") * 100.0, F.sum("calls").over(day)), 2)
    return per_day.select("received_date", "outcome", "calls", share.alias("share_pct"))


def newest_ticket_update() -> Column:
    """Aggregate: a ticket's current fields, by update time, then request id."""
    ts = iso_instant_utc("updated_at")
    return F.max(
        F.struct(
            ts.isNotNull().alias("_parsed"),
            ts.alias("updated_at"),
            F.col("request_id").alias("_request_id"),
            "status", "priority", "subject", "agent_email", "group_name",
        )
    )


def ticket_state_parts(admitted: DataFrame) -> DataFrame:
    """Per ticket: the newest update (partial, mergeable), update calls and first receipt."""
    updates = admitted.where((F.col("outcome") == "accepted") & (F.col("event_type") == "ticket_updated"))
    return updates.groupBy("ticket_id").agg(
        newest_ticket_update().alias("_current"),
        F.count(F.lit(1)).alias("update_calls"),
        F.min("received_at").alias("first_received"),
    )


def merge_ticket_state(state: DataFrame | None, parts: DataFrame) -> DataFrame:
    """Fold new per-ticket parts into the state; max, sum and min make the fold order-free."""
    combined = parts if state is None else state.unionByName(parts)
    return combined.groupBy("ticket_id").agg(
        F.max("_current").alias("_current"),
        F.sum("update_calls").alias("update_calls"),
        F.min("first_received").alias("first_received"),
    )


def ticket_state_view(state: DataFrame) -> DataFrame:
    return state.select(
        "ticket_id",
        F.col("_current.status").alias("status"),
        F.col("_current.priority").alias("priority"),
        F.col("_current.subject").alias("subject"),
        F.col("_current.agent_email").alias("agent_email"),
        F.col("_current.group_name").alias("group_name"),
        F.col("_current.updated_at").alias("updated_at"),
        F.col("update_calls").cast("bigint").alias("update_calls"),
        "first_received",
    )


def ticket_resolution_times(admitted: DataFrame) -> DataFrame:
    """Per ticket: when it was opened and first resolved, the hours between, and its current priority and group.

    Minima and the newest update don't depend on the order of calls or on repeats.
    """
    updates = admitted.where((F.col("outcome") == "accepted") & (F.col("event_type") == "ticket_updated"))
    done = F.col("status").isin("resolved", "closed")
    times = updates.groupBy("ticket_id").agg(
        F.min(iso_instant_utc("created_at")).alias("opened_at"),
        F.min(F.when(done, iso_instant_utc("updated_at"))).alias("resolved_at"),
        newest_ticket_update().alias("_current"),
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("opened_at"), F.col("resolved_at")) / F.lit(3.6e9)
    return times.select("ticket_id", "opened_at", "resolved_at", hours.alias("hours_to_resolve"), "_current.priority", "_current.group_name")


def rfi_elements(pages: DataFrame, carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(normalized object elements of good pages, rejected pages with a reason).

    Page columns named in ``carry`` are passed through to the elements.
    """
    doc = J.parse(F.col("body"))
    staged = pages.withColumn("_doc", doc).withColumn("_items", F.try_variant_get("_doc", "$", "array<variant>"))
    rejects = staged.where(F.col("_items").isNull()).select(
        "page_id", "company_id", "project_id", "polled_at",
        F.when(F.col("_doc").isNull(), F.lit("invalid_json")).otherwise(F.lit("not_an_array")).alias("reason"),
        "body",
    )
    elements = staged.where(F.col("_items").isNotNull()).select(
        "page_id", "company_id", "polled_at", *carry, F.posexplode("_items").alias("position", "_e")
    )
    objects = elements.where(F.try_variant_get("_e", "$", "map<string,variant>").isNotNull())
    rows = objects.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        F.lit(RFI_SOURCE).alias("source"),
        F.lit("rfi_updated").alias("event_type"),
        "company_id",
        *[J.text_or_empty(F.col("_e"), path).alias(name) for name, path in RFI_PATHS],
        "polled_at",
        *carry,
    )
    return rows, rejects


def rfi_updates_in_lookback(rows: DataFrame, lookback_hours: float = 1.0) -> DataFrame:
    """Elements updated strictly after their poll time minus the lookback."""
    seconds = int(round(lookback_hours * 3600))
    cutoff = F.col("polled_at") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
    return rows.where(iso_instant_utc("updated_at") > cutoff)


def rfi_queue_messages(rows: DataFrame, as_of: datetime) -> DataFrame:
    """One JSON queue message per RFI row; the key (page_id, position) makes re-sends idempotent."""
    body = F.to_json(
        F.struct(
            "source", "event_type", F.lit(iso_utc_text(as_of)).alias("ingested_at"), "company_id", "project_id",
            "rfi_id", "subject", "status", "created_by", "created_at", "updated_at",
        )
    )
    return rows.select("page_id", "position", body.alias("body"))


def rfi_state_parts(rows: DataFrame) -> DataFrame:
    """Per (project, RFI): the newest element (mergeable), element count and last poll time."""
    ts = iso_instant_utc("updated_at")
    newest = F.max(
        F.struct(
            ts.isNotNull().alias("_parsed"), ts.alias("updated_at"), "page_id", "position",
            "status", "subject", "created_by",
        )
    )
    return (
        rows.where(F.col("rfi_id") != "")
        .groupBy("project_id", "rfi_id")
        .agg(newest.alias("_current"), F.count(F.lit(1)).alias("polls"), F.max("polled_at").alias("last_polled"))
    )


def merge_rfi_state(state: DataFrame | None, parts: DataFrame) -> DataFrame:
    """Fold new per-RFI parts into the state; max, sum and max make the fold order-free."""
    combined = parts if state is None else state.unionByName(parts)
    return combined.groupBy("project_id", "rfi_id").agg(
        F.max("_current").alias("_current"),
        F.sum("polls").alias("polls"),
        F.max("last_polled").alias("last_polled"),
    )


def rfi_state_view(state: DataFrame) -> DataFrame:
    return state.select(
        "project_id", "rfi_id",
        F.col("_current.status").alias("status"),
        F.col("_current.subject").alias("subject"),
        F.col("_current.created_by").alias("created_by"),
        F.col("_current.updated_at").alias("updated_at"),
        F.col("polls").cast("bigint").alias("polls"),
        "last_polled",
    )


def rfi_state(rows: DataFrame) -> DataFrame:
    """Current state per (project, RFI): the newest element, poll count and last poll time."""
    return rfi_state_view(rfi_state_parts(rows))


def queue_events(messages: DataFrame, carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(stored rows: message_id, source, event_type, payload; rejected messages).

    Columns named in ``carry`` are passed through to the stored rows.
    """
    doc = J.parse(F.col("body"))
    staged = messages.withColumn("_doc", doc).withColumn("_ok", J.is_object_text(F.col("body"), F.col("_doc")))
    stored = staged.where("_ok").select(
        "message_id",
        F.coalesce(J.non_empty_text(F.col("_doc"), "$.source"), F.lit(UNKNOWN_SOURCE)).alias("source"),
        J.text_or_empty(F.col("_doc"), "$.event_type").alias("event_type"),
        F.col("body").alias("payload"),
        *carry,
    )
    rejected = staged.where(~F.col("_ok")).select(
        "message_id", "enqueued_at", F.lit("invalid_json").alias("reason"), "body"
    )
    return stored, rejected


def push_events(pushes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per envelope with object data, keyed by push_id and position; rejected pushes)."""
    text = F.col("body")
    doc = J.parse(text)
    staged = pushes.withColumn("_doc", doc)
    envelopes = (
        F.when(J.is_array_text(text, F.col("_doc")), F.try_variant_get("_doc", "$", "array<variant>"))
        .when(J.is_object_text(text, F.col("_doc")), F.array(F.col("_doc")))
    )
    staged = staged.withColumn("_envs", envelopes)
    rejected = staged.where(F.col("_envs").isNull()).select(
        "push_id", "received_at", F.lit("not_an_envelope_or_list").alias("reason"), "body"
    )
    exploded = staged.where(F.col("_envs").isNotNull()).select(
        "push_id", F.posexplode("_envs").alias("position", "_env")
    )
    data = J.value_at(F.col("_env"), "$.data")
    with_data = exploded.withColumn("_data", data).withColumn("payload", F.to_json("_data"))
    rows = with_data.where(F.col("payload").startswith("{")).select(
        "push_id",
        F.col("position").cast("int").alias("position"),
        F.coalesce(J.non_empty_text(F.col("_data"), "$.source"), F.lit(UNKNOWN_SOURCE)).alias("source"),
        J.text_or_empty(F.col("_data"), "$.event_type").alias("event_type"),
        J.text_at(F.col("_env"), "$.eventType").alias("event_grid_type"),
        "payload",
    )
    return rows, rejected


def ticket_view_from_payload(df: DataFrame, origin: str, id_col: str, position) -> DataFrame:
    """Typed ticket fields read from stored JSON payloads."""
    doc = J.parse(F.col("payload"))
    return df.select(
        F.lit(origin).alias("origin"),
        F.col(id_col).cast("bigint").alias("origin_id"),
        (F.col(position) if isinstance(position, str) else position).cast("int").alias("position"),
        J.text_or_empty(doc, "$.ticket_id").alias("ticket_id"),
        J.text_or_empty(doc, "$.event_type").alias("event_type"),
        J.text_or_empty(doc, "$.status").alias("status"),
        J.text_or_empty(doc, "$.priority").alias("priority"),
        J.text_or_empty(doc, "$.group_name").alias("group_name"),
        iso_instant_utc(J.text_at(doc, "$.updated_at")).alias("updated_at"),
    )


def unified_ticket_events(admitted: DataFrame, queue_rows: DataFrame, push_rows: DataFrame) -> DataFrame:
    """Ticket events from webhook, queue and push paths in one typed table; nothing is merged."""
    webhook = admitted.where(F.col("outcome") == "accepted").select(
        F.lit("webhook").alias("origin"),
        F.col("request_id").alias("origin_id"),
        F.lit(0).alias("position"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ["ticket_id", "event_type", "status", "priority", "group_name"]],
        iso_instant_utc("updated_at").alias("updated_at"),
    )
    queue = ticket_view_from_payload(queue_rows.where(F.col("source") == TICKET_SOURCE), "queue", "message_id", F.lit(0))
    push = ticket_view_from_payload(push_rows.where(F.col("source") == TICKET_SOURCE), "push", "push_id", "position")
    return webhook.unionByName(queue).unionByName(push)
