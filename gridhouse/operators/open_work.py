"""Support tickets and construction RFIs that stood open at the end of each day."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.functions import iso_instant_utc

_ITEM = ["work_type", "project", "item"]


def work_updates(admitted: DataFrame, rfi_rows: DataFrame) -> DataFrame:
    """Every readable update of a ticket or an RFI in one shape: item, owner, status, time, and the order of ties."""
    tickets = admitted.where("outcome = 'accepted' and event_type = 'ticket_updated'").select(
        F.lit("ticket").alias("work_type"), F.lit("").alias("project"), F.col("ticket_id").alias("item"), F.col("group_name").alias("owner"),
        "status", iso_instant_utc("updated_at").alias("updated_at"), F.col("request_id").alias("call"), F.lit(0).alias("position"),
    )
    rfis = rfi_rows.where("rfi_id <> ''").select(
        F.lit("rfi").alias("work_type"), F.col("project_id").alias("project"), F.col("rfi_id").alias("item"), F.col("project_id").alias("owner"),
        "status", iso_instant_utc("updated_at").alias("updated_at"), F.col("page_id").alias("call"), "position",
    )
    return tickets.unionByName(rfis).where("updated_at is not null")


def open_work_daily(updates: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Open items per day, kind of work and owner, with the oldest of their latest updates.

    Updates shrink to the last one of each item and day before anything else, so an item's history has at most
    one row a day. Stretches of days in one state are then counted per owner before they are spread over their days.
    """
    first, after = F.lit(first_day), F.date_add(F.lit(last_day), 1)
    day = F.greatest(F.to_date("updated_at"), first)
    last_of_day = F.max_by(F.struct("owner", "status", "updated_at"), F.struct("updated_at", "call", "position"))
    states = updates.withColumn("day", day).where(F.col("day") < after).groupBy(*_ITEM, "day").agg(last_of_day.alias("state"))
    until = F.coalesce(F.lead("day").over(Window.partitionBy(*_ITEM).orderBy("day")), after)
    spans = states.withColumn("until", until).select("work_type", "day", "until", "state.*")
    still_open = spans.where(~F.coalesce(F.col("status").isin("resolved", "closed"), F.lit(False)))
    counted = still_open.groupBy("work_type", "owner", "day", "until").agg(F.count("*").alias("n"), F.min("updated_at").alias("oldest"))
    days = F.sequence("day", F.date_sub("until", 1))
    return (
        counted.select(F.explode(days).alias("day"), "work_type", "owner", "n", "oldest")
        .groupBy("day", "work_type", "owner")
        .agg(F.sum("n").alias("open_items"), F.min("oldest").alias("oldest_update"))
    )
