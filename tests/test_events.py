import hashlib
import hmac
import json
from datetime import datetime

import pytest


from gridhouse.operators import events as ev
from gridhouse.operators.ranking import _with_range, drain_batches, global_rank
from gridhouse.plans.events import upsert_ticket_state

# Made-up signing secret and ticket payloads for the tests.
SECRET = "test-secret"
AS_OF = datetime(2026, 6, 1)


def _sign(body: bytes) -> str:
    return hmac.new(SECRET.encode(), body, hashlib.sha256).hexdigest()


def _requests(spark, bodies, signatures=None):
    rows = []
    for i, b in enumerate(bodies, start=1):
        sig = _sign(b) if signatures is None else signatures[i - 1]
        rows.append((i, datetime(2026, 5, 1, i % 24), bytearray(b), sig))
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, body binary, signature string")


def test_admission_order_and_truthiness(spark):
    bodies = [
        b'{"freshdesk_webhook": {"ticket_id": 42, "ticket_subject": "Rack warm", "agent": {"email": "a@example.com"}}}',
        b'{"ticket_id": "0"}',
        b'{"ticket_id": 0}',
        b'{"ticket_subject": "no id"}',
        b'{"ticket_id": null, "group": {"name": "Ops"}}',
        b'{"truncated": ',
        b'[1, 2]',
        b'{"ticket_id": 7}',
        b'{"ticket_id": 8}',
    ]
    sigs = [_sign(b) for b in bodies]
    sigs[7] = sigs[7].upper()
    sigs[8] = None
    rows = {r["request_id"]: r for r in ev.admit_tickets(_requests(spark, bodies, sigs), SECRET).collect()}
    assert [rows[i]["event_type"] for i in (1, 2, 3, 4, 5)] == [
        "ticket_updated", "ticket_updated", "ticket_created", "ticket_created", "ticket_created"]
    assert rows[1]["ticket_id"] == "42" and rows[1]["agent_email"] == "a@example.com" and rows[1]["subject"] == "Rack warm"
    assert rows[4]["ticket_id"] == "" and rows[5]["group_name"] == "Ops"
    assert [rows[i]["outcome"] for i in (6, 7, 8, 9)] == ["invalid_json", "invalid_json", "invalid_signature", "invalid_signature"]
    assert rows[6]["source"] is None
    assert rows[1]["raw_payload"] == bodies[0].decode()


def test_signature_is_checked_before_json(spark):
    bad = b'{"broken": '
    out = ev.admit_tickets(_requests(spark, [bad], ["deadbeef"]), SECRET).collect()[0]
    assert out["outcome"] == "invalid_signature"


def test_envelopes_are_stable_and_carry_the_ticket(spark):
    body = b'{"ticket_id": 42, "ticket_status": "open"}'
    admitted = ev.admit_tickets(_requests(spark, [body, body]), SECRET)
    a = ev.ticket_envelopes(admitted, AS_OF).orderBy("request_id").collect()
    b = ev.ticket_envelopes(admitted, AS_OF).orderBy("request_id").collect()
    assert [r["id"] for r in a] == [r["id"] for r in b]
    assert a[0]["id"] != a[1]["id"]
    assert a[0]["subject"] == "tickets/42" and a[0]["eventTime"] == "2026-06-01T00:00:00+00:00"
    data = json.loads(a[0]["data"])
    assert data["status"] == "open" and data["ingested_at"] == "2026-06-01T00:00:00+00:00"
    assert len(data) == 13


def test_ticket_state_is_order_free_and_replay_safe(spark, out_dir):
    bodies = [
        b'{"ticket_id": 5, "ticket_status": "open", "ticket_updated_at": "2026-05-01T10:00:00Z"}',
        b'{"ticket_id": 5, "ticket_status": "closed", "ticket_updated_at": "2026-05-01T09:00:00-05:00"}',
        b'{"ticket_id": 5, "ticket_status": "pending", "ticket_updated_at": "garbage"}',
        b'{"ticket_id": 6, "ticket_status": "open", "ticket_updated_at": "2026-05-02T10:00:00+00:00"}',
    ]
    admitted = ev.admit_tickets(_requests(spark, bodies), SECRET)
    a_root, b_root = f"{out_dir}/a", f"{out_dir}/b"
    upsert_ticket_state(a_root, admitted)
    upsert_ticket_state(b_root, admitted.where("request_id >= 3"))
    upsert_ticket_state(b_root, admitted.where("request_id < 3"))
    upsert_ticket_state(b_root, admitted.where("request_id < 3"))
    a = sorted(map(tuple, ev.ticket_state_view(upsert_ticket_state(a_root, admitted.limit(0))).collect()))
    b = sorted(map(tuple, ev.ticket_state_view(upsert_ticket_state(b_root, admitted.limit(0))).collect()))
    assert a == b
    t5 = [r for r in a if r[0] == "5"][0]
    assert t5[1] == "closed" and t5[6] == datetime(2026, 5, 1, 14, 0) and t5[7] == 3


def test_push_unwrap_per_envelope_source(spark):
    pushes = [
        (1, datetime(2026, 5, 1), json.dumps({"eventType": "t", "data": {"source": "freshdesk", "event_type": "ticket_updated"}})),
        (2, datetime(2026, 5, 1), json.dumps([
            {"eventType": "r", "data": {"source": "procore", "event_type": "rfi_updated"}},
            {"eventType": "x"},
            {"data": {"event_type": None, "source": ""}},
            {"data": "not an object"},
        ])),
        (3, datetime(2026, 5, 1), '"just text"'),
        (4, datetime(2026, 5, 1), '{"data": {"source": "freshdesk"'),
    ]
    df = spark.createDataFrame(pushes, "push_id bigint, received_at timestamp_ntz, body string")
    rows, rejected = ev.push_events(df)
    got = {(r["push_id"], r["position"]): r for r in rows.collect()}
    assert set(got) == {(1, 0), (2, 0), (2, 2)}
    assert got[(2, 0)]["source"] == "procore" and got[(2, 2)]["source"] == "unknown"
    assert got[(2, 2)]["event_type"] == "" and got[(2, 2)]["event_grid_type"] is None
    assert json.loads(got[(1, 0)]["payload"]) == {"source": "freshdesk", "event_type": "ticket_updated"}
    assert sorted(r["push_id"] for r in rejected.collect()) == [3, 4]


def test_queue_events_default_source(spark):
    msgs = [
        (1, datetime(2026, 5, 1), '{"source": "procore", "event_type": "rfi_updated"}'),
        (2, datetime(2026, 5, 1), '{"source": "", "event_type": null}'),
        (3, datetime(2026, 5, 1), '{"event_type": "x"}'),
        (4, datetime(2026, 5, 1), '{"source": "freshdesk"'),
    ]
    df = spark.createDataFrame(msgs, "message_id bigint, enqueued_at timestamp_ntz, body string")
    stored, rejected = ev.queue_events(df)
    got = {r["message_id"]: (r["source"], r["event_type"]) for r in stored.collect()}
    assert got == {1: ("procore", "rfi_updated"), 2: ("unknown", ""), 3: ("unknown", "x")}
    assert [r["message_id"] for r in rejected.collect()] == [4]


def test_global_rank_matches_a_sorted_numbering(spark):
    ids = [5, 3, 1000, 17, 2048, 2049, 4096, 9, 1 << 20, 12]
    df = spark.createDataFrame([(i,) for i in ids], "message_id bigint")
    got = {r["message_id"]: r["rank"] for r in global_rank(df, "message_id", rows_per_range=1024).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(ids))}
    batches = {r["message_id"]: r["batch"] for r in drain_batches(df, "message_id", 3).collect()}
    assert batches == {k: i // 3 + 1 for i, k in enumerate(sorted(ids))}


@pytest.mark.parametrize("lookback,expected", [(1.0, {0}), (48.0, {0, 1})])
def test_rfi_lookback_is_strict_and_offset_aware(spark, lookback, expected):
    body = json.dumps([
        {"id": "RFI-1", "project_id": "P-1", "updated_at": "2026-05-01T04:30:00-05:00", "created_by": {"email": "a@example.com"}},
        {"id": "RFI-2", "project_id": "P-1", "updated_at": "2026-04-30T09:00:00Z"},
        {"id": "RFI-3", "updated_at": "garbage"},
        "not an object",
    ])
    pages = spark.createDataFrame(
        [(1, "C-1", "P-1", datetime(2026, 5, 1, 10, 0), body), (2, "C-1", "P-1", datetime(2026, 5, 1), "{oops")],
        "page_id bigint, company_id string, project_id string, polled_at timestamp_ntz, body string",
    )
    rows, rejects = ev.rfi_elements(pages)
    recent = ev.rfi_updates_in_lookback(rows, lookback).collect()
    assert {r["position"] for r in recent} == expected
    first = [r for r in recent if r["position"] == 0][0]
    assert first["created_by"] == "a@example.com" and first["company_id"] == "C-1" and first["subject"] == ""
    assert [r["page_id"] for r in rejects.collect()] == [2]
    state = {r["rfi_id"]: r for r in ev.rfi_state(rows).collect()}
    assert set(state) == {"RFI-1", "RFI-2", "RFI-3"}
    assert state["RFI-1"]["updated_at"] == datetime(2026, 5, 1, 9, 30)


def test_rfi_state_merge_is_replay_safe(spark, out_dir):
    from gridhouse.plans.events import upsert_rfi_state

    body = json.dumps([
        {"id": "RFI-1", "project_id": "P-1", "status": "open", "updated_at": "2026-05-01T04:30:00Z"},
        {"id": "RFI-1", "project_id": "P-1", "status": "closed", "updated_at": "2026-05-02T04:30:00Z"},
    ])
    pages = spark.createDataFrame(
        [(1, "C-1", "P-1", datetime(2026, 5, 3), body)],
        "page_id bigint, company_id string, project_id string, polled_at timestamp_ntz, body string",
    )
    rows, _ = ev.rfi_elements(pages)
    upsert_rfi_state(out_dir, rows)
    state = ev.rfi_state_view(upsert_rfi_state(out_dir, rows)).collect()
    assert len(state) == 1 and state[0]["polls"] == 2 and state[0]["status"] == "closed"


def test_ranks_of_sparse_ids(spark):
    ids = [k**5 - 2000 for k in range(500)]
    df = spark.createDataFrame([(i,) for i in ids[::-1]], "id long")
    assert {r["id"]: r["rank"] for r in global_rank(df, "id", rows_per_range=20).collect()} == {i: k + 1 for k, i in enumerate(ids)}
    assert max(r["count"] for r in _with_range(df, "id", 20).groupBy("_range").count().collect()) <= 60
