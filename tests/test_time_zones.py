"""Results do not depend on the session time zone."""

from datetime import datetime

import pytest

from gridhouse.functions.timefmt import compact_stamp, iso_micros_text, truncate_to_hour, weekday_name
from gridhouse.sources.tables import read_table


@pytest.fixture()
def zone(spark):
    def set_zone(tz):
        spark.conf.set("spark.sql.session.timeZone", tz)
    before = spark.conf.get("spark.sql.session.timeZone")
    yield set_zone
    spark.conf.set("spark.sql.session.timeZone", before)


def test_text_of_a_daylight_saving_gap_time(spark, zone):
    df = spark.createDataFrame([(datetime(2026, 3, 8, 2, 30, 15, 250000),)], "ts timestamp_ntz")
    for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
        zone(tz)
        r = df.select(iso_micros_text("ts"), compact_stamp("ts"), truncate_to_hour("ts"), weekday_name("ts")).collect()[0]
        assert tuple(r) == ("2026-03-08T02:30:15.250000", "20260308_023015", datetime(2026, 3, 8, 2), "Sunday"), tz
