from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridhouse.functions import (
    hmac_sha256_hex,
    hour_period_ts,
    iso_instant_utc,
    number_from_text,
    report_ts,
    round_half_even,
    row_fingerprint,
)


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("x,expected", [(0.125, 0.12), (1.005, 1.0), (8.345, 8.35), (2.5, 2.5), (None, None)])
def test_round_half_even_two_places(spark, x, expected):
    assert _one(spark, lambda c: round_half_even(c, 2), x, "v double") == expected


@pytest.mark.parametrize(
    "text,expected",
    [("12", 12.0), ("-5", -5.0), ("7.50", 7.5), (".5", 0.5), ("n/a", None), ("NaN", None), ("", None),
     ("-", None), ("N/A", None), ("1e5", None), (None, None)],
)
def test_number_from_text(spark, text, expected):
    assert _one(spark, number_from_text, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("2026-05-05T07", datetime(2026, 5, 5, 7)), ("2026-02-30T07", None), ("bad", None), (None, None),
     ("2026-05-05 07", None)],
)
def test_hour_period(spark, text, expected):
    assert _one(spark, hour_period_ts, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("2026-05-05T07:13:59", datetime(2026, 5, 5, 7, 13, 59)), ("2026-05-05 07:00:00", datetime(2026, 5, 5, 7)),
     ("", None), ("2026-05-05", None), ("2026-13-05T07:00:00", None)],
)
def test_report_timestamp(spark, text, expected):
    assert _one(spark, report_ts, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("2026-05-17T04:52:27Z", datetime(2026, 5, 17, 4, 52, 27)),
     ("2026-05-17T04:52:27+00:00", datetime(2026, 5, 17, 4, 52, 27)),
     ("2026-05-17T04:52:27-05:00", datetime(2026, 5, 17, 9, 52, 27)),
     ("2026-05-17T04:52:27+0130", datetime(2026, 5, 17, 3, 22, 27)),
     ("2026-05-17T04:52:27", datetime(2026, 5, 17, 4, 52, 27)),
     ("2026-05-17T04:52:27.250000Z", datetime(2026, 5, 17, 4, 52, 27, 250000)),
     ("yesterday", None), (None, None)],
)
def test_iso_instant_applies_offset(spark, text, expected):
    assert _one(spark, iso_instant_utc, text) == expected


def test_hmac_matches_rfc2104(spark):
    # Made-up secret and body for the test.
    df = spark.createDataFrame([(bytearray(b'{"ticket_id":42}'),)], "b binary")
    got = df.select(hmac_sha256_hex("b", "test-secret")).collect()[0][0]
    assert got == "de9b138dc478699034bc59db96caab9b83af37cae1525597d9b054d45fb7dbd4"


def test_hmac_long_key_is_hashed_first(spark):
    import hashlib
    import hmac

    key = b"k" * 100
    body = b"payload"
    df = spark.createDataFrame([(bytearray(body),)], "b binary")
    assert df.select(hmac_sha256_hex("b", key)).collect()[0][0] == hmac.new(key, body, hashlib.sha256).hexdigest()


def test_row_fingerprint_is_null_aware(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None), ("null", None)], "x string, y string")
    hashes = [r[0] for r in df.select(row_fingerprint("x", "y")).collect()]
    assert hashes[0] == hashes[2]
    assert len({hashes[0], hashes[1], hashes[3]}) == 3
