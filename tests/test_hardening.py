"""Rows that landed tables rarely hold: odd numbers, malformed JSON, strange sources, runs that stop halfway.

All rows are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridhouse.functions import exact_sum
from gridhouse.functions import jsondoc as J
from gridhouse.plans import events
from gridhouse.streaming import ingest


def test_json_must_be_the_whole_text(spark):
    good = ['{"a":1}', ' {"a":1} ', "[1,2]", "null", '"x"', "7"]
    bad = ['{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '1,"w":2', "1] [2", "1} {", "", None, '{"a":']
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(good + bad)], "k int, t string")
    valid = {r.k for r in rows.where(J.parse(F.col("t")).isNotNull()).collect()}
    assert valid == set(range(len(good)))


@pytest.mark.parametrize("values,total", [([1e34, 1.0], 1e34), ([0.12345678, 0.00000001], 0.12345679), ([None, 2.5], 2.5), ([None], None)])
def test_sums_never_fail_or_lose_digits(spark, values, total):
    assert spark.createDataFrame([(v,) for v in values], "v double").agg(exact_sum("v")).first()[0] == total


def test_any_text_can_be_a_source(spark, out_dir):
    sources = ["7", "007", "s" * 300, "a/b=c"]
    rows = [(k, dt.datetime(2026, 3, 1), f'{{"source":"{s}","event_type":"e"}}') for k, s in enumerate(sources)]
    spark.createDataFrame(rows, "message_id long, enqueued_at timestamp_ntz, body string").write.parquet(f"{out_dir}/queue")
    stored = ingest.queue_drain_stream(spark, f"{out_dir}/queue", f"{out_dir}/lake")
    assert {r.message_id: r.source for r in stored.collect()} == dict(enumerate(sources))


def test_stream_of_bad_messages_is_empty(spark, out_dir):
    rows = [(1, dt.datetime(2026, 3, 1), "no json")]
    spark.createDataFrame(rows, "message_id long, enqueued_at timestamp_ntz, body string").write.parquet(f"{out_dir}/queue")
    assert ingest.queue_drain_stream(spark, f"{out_dir}/queue", f"{out_dir}/lake").count() == 0


def test_state_and_merged_keys_are_published_together(spark, out_dir):
    state, keys = spark.createDataFrame([("t1", 3)], "id string, n int"), spark.createDataFrame([(1,), (2,)], "request_id long")
    assert events.read_state(spark, out_dir, "tickets") == (None, None)
    events.publish_state(state, keys, out_dir, "tickets")
    read, merged = events.read_state(spark, out_dir, "tickets")
    assert read.collect() == state.collect() and sorted(r.request_id for r in merged.collect()) == [1, 2]


def test_a_ticket_wrapper_that_is_no_object_leaves_the_body_as_the_ticket(spark):
    import hashlib
    import hmac

    from gridhouse.operators.events import admit_tickets

    secret = "made-up-test-secret"
    # Bodies made up for the test.
    bodies = [b'{"freshdesk_webhook": null, "ticket_id": 7}', b'{"freshdesk_webhook": "x", "ticket_id": 7}', b'{"freshdesk_webhook": {"ticket_id": 7}}']
    rows = [(i, None, bytearray(b), hmac.new(secret.encode(), b, hashlib.sha256).hexdigest()) for i, b in enumerate(bodies)]
    calls = spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, body binary, signature string")
    assert [r.ticket_id for r in admit_tickets(calls, secret).collect()] == ["7"] * 3
