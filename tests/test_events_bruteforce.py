"""Event jobs against plain-Python versions of their rules, over the landed test tables."""

import hashlib
import hmac
import json
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from gridhouse.operators import events as ev
from gridhouse.plans.events import WEBHOOK_SECRET
from gridhouse.sources.tables import read_table


def _folders(data_root):
    import os

    return [f for f in (f"{data_root}/sf0.01", f"{data_root}/odd") if os.path.isdir(f)]


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _text(v):
    if v is None:
        return ""
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def _get(obj, *path):
    for key in path:
        if not isinstance(obj, dict) or key not in obj:
            return None
        obj = obj[key]
    return obj


def _utc(text):
    if not isinstance(text, str):
        return None
    try:
        t = datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(timezone.utc).replace(tzinfo=None)
    return t


def _expected_ticket(row):
    body, sig = row["body"], row["signature"]
    expected = hmac.new(WEBHOOK_SECRET.encode(), body, hashlib.sha256).hexdigest()
    if not sig or sig != expected:
        return ("invalid_signature",) + (None,) * 12
    try:
        doc = json.loads(body)
    except (ValueError, UnicodeDecodeError):
        return ("invalid_json",) + (None,) * 12
    if not isinstance(doc, dict):
        return ("invalid_json",) + (None,) * 12
    t = doc["freshdesk_webhook"] if isinstance(doc.get("freshdesk_webhook"), dict) else doc
    tid = _get(t, "ticket_id")
    updated = isinstance(t, dict) and "ticket_id" in t and not (tid is None or tid == "" or tid is False or (not isinstance(tid, (str, bool)) and isinstance(tid, (int, float)) and tid == 0))
    return (
        "accepted", "freshdesk", "ticket_updated" if updated else "ticket_created", _text(tid),
        _text(_get(t, "ticket_subject")), _text(_get(t, "ticket_status")), _text(_get(t, "ticket_priority")),
        _text(_get(t, "requester", "email")), _text(_get(t, "agent", "email")), _text(_get(t, "group", "name")),
        _text(_get(t, "ticket_created_at")), _text(_get(t, "ticket_updated_at")), body.decode("utf-8"),
    )


def test_ticket_admission_matches_python(spark, data_root):
    for folder in _folders(data_root):
        got = {
            r["request_id"]: tuple(r)[1:]
            for r in ev.admit_tickets(read_table(spark, folder, "ticket_requests"), WEBHOOK_SECRET)
            .select(*ev.TICKET_INGEST_COLUMNS).collect()
        }
        for row in _rows(folder, "ticket_requests"):
            assert got[row["request_id"]] == _expected_ticket(row), (folder, row["request_id"])


def _expected_rfis(folder, lookback_hours):
    out = {}
    for page in _rows(folder, "rfi_pages"):
        try:
            items = json.loads(page["body"])
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        cutoff = None if lookback_hours is None else page["polled_at"] - timedelta(hours=lookback_hours)
        for pos, e in enumerate(items):
            if not isinstance(e, dict):
                continue
            if lookback_hours is not None:
                ts = _utc(e.get("updated_at"))
                if ts is None or not ts > cutoff:
                    continue
            out[(page["page_id"], pos)] = (
                page["company_id"], _text(e.get("project_id")), _text(e.get("id")), _text(e.get("subject")),
                _text(e.get("status")), _text(_get(e, "created_by", "email")), _text(e.get("created_at")),
                _text(e.get("updated_at")),
            )
    return out


def test_rfi_normalization_matches_python(spark, data_root):
    for folder in _folders(data_root):
        rows, _ = ev.rfi_elements(read_table(spark, folder, "rfi_pages"))
        got = {
            (r["page_id"], r["position"]): (
                r["company_id"], r["project_id"], r["rfi_id"], r["subject"], r["status"], r["created_by"],
                r["created_at"], r["updated_at"],
            )
            for r in ev.rfi_updates_in_lookback(rows, 1.0).collect()
        }
        assert got == _expected_rfis(folder, 1.0), folder


def _source(v):
    return v if isinstance(v, str) and v != "" else "unknown"


def test_queue_and_push_unwrap_match_python(spark, data_root):
    for folder in _folders(data_root):
        stored, _ = ev.queue_events(read_table(spark, folder, "queue_messages"))
        got = {r["message_id"]: (r["source"], r["event_type"], r["payload"]) for r in stored.collect()}
        want = {}
        for m in _rows(folder, "queue_messages"):
            try:
                doc = json.loads(m["body"])
            except ValueError:
                continue
            if isinstance(doc, dict):
                want[m["message_id"]] = (_source(doc.get("source")), _text(doc.get("event_type")), m["body"])
        assert got == want, folder

        rows, _ = ev.push_events(read_table(spark, folder, "event_pushes"))
        got = {
            (r["push_id"], r["position"]): (r["source"], r["event_type"], r["event_grid_type"], json.loads(r["payload"]))
            for r in rows.collect()
        }
        want = {}
        for p in _rows(folder, "event_pushes"):
            try:
                doc = json.loads(p["body"])
            except ValueError:
                continue
            envs = [doc] if isinstance(doc, dict) else doc if isinstance(doc, list) else None
            if envs is None:
                continue
            for pos, env in enumerate(envs):
                if isinstance(env, dict) and isinstance(env.get("data"), dict):
                    d = env["data"]
                    grid = env.get("eventType")
                    want[(p["push_id"], pos)] = (
                        _source(d.get("source")), _text(d.get("event_type")),
                        None if grid is None else _text(grid), d,
                    )
        assert got == want, folder


def test_ticket_state_and_daily_outcomes_match_python(spark, data_root, out_dir):
    from gridhouse.plans.events import ticket_latest_state_job, ticket_rejects_daily_job

    for i, folder in enumerate(_folders(data_root)):
        requests = _rows(folder, "ticket_requests")
        admitted = {r["request_id"]: (_expected_ticket(r), r["received_at"]) for r in requests}
        state = {}
        for rid, (t, received) in admitted.items():
            if t[0] != "accepted" or t[2] != "ticket_updated":
                continue
            ts = _utc(t[11])
            order = (ts is not None, ts or datetime.min, rid)
            cur = state.get(t[3])
            row = (t[5], t[6], t[4], t[8], t[9], ts)
            if cur is None:
                state[t[3]] = [order, row, 1, received]
            else:
                cur[2] += 1
                cur[3] = min(cur[3], received)
                if order > cur[0]:
                    cur[0], cur[1] = order, row
        want = {k: (*v[1], v[2], v[3]) for k, v in state.items()}
        got = {r[0]: tuple(r)[1:] for r in ticket_latest_state_job(spark, folder, output_root=f"{out_dir}/{i}").collect()}
        assert got == want, folder

        days = {}
        for rid, (t, received) in admitted.items():
            days.setdefault(received.date(), {}).setdefault(t[0], 0)
            days[received.date()][t[0]] += 1
        got = {(r["received_date"], r["outcome"]): r["calls"] for r in ticket_rejects_daily_job(spark, folder).collect()}
        want = {(d, o): n for d, per in days.items() for o, n in per.items()}
        assert got == want, folder


def test_rfi_state_matches_python(spark, data_root, out_dir):
    from gridhouse.plans.events import rfi_latest_state_job

    for i, folder in enumerate(_folders(data_root)):
        pages = {p["page_id"]: p for p in _rows(folder, "rfi_pages")}
        state = {}
        for (page_id, pos), v in _expected_rfis(folder, None).items():
            if v[2] == "":
                continue
            ts = _utc(v[7])
            order = (ts is not None, ts or datetime.min, page_id, pos)
            key = (v[1], v[2])
            polled = pages[page_id]["polled_at"]
            cur = state.get(key)
            row = (v[4], v[3], v[5], ts)
            if cur is None:
                state[key] = [order, row, 1, polled]
            else:
                cur[2] += 1
                cur[3] = max(cur[3], polled)
                if order > cur[0]:
                    cur[0], cur[1] = order, row
        want = {k: (*v[1], v[2], v[3]) for k, v in state.items()}
        got = {(r[0], r[1]): tuple(r)[2:] for r in rfi_latest_state_job(spark, folder, output_root=f"{out_dir}/{i}").collect()}
        assert got == want, folder


def test_outbox_envelopes_match_python(spark, data_root, out_dir):
    from gridhouse.plans.events import ticket_outbox_job

    folder = f"{data_root}/sf0.01"
    got = {r["request_id"]: r for r in ticket_outbox_job(spark, folder, output_root=out_dir).collect()}
    keys = ["source", "event_type", "ticket_id", "subject", "status", "priority", "requester_email",
            "agent_email", "group_name", "created_at", "updated_at", "raw_payload"]
    accepted = {r["request_id"]: _expected_ticket(r) for r in _rows(folder, "ticket_requests")}
    accepted = {k: v for k, v in accepted.items() if v[0] == "accepted"}
    assert set(got) == set(accepted)
    assert len({r["id"] for r in got.values()}) == len(got)
    for rid, t in accepted.items():
        env = got[rid]
        data = json.loads(env["data"])
        assert data == {**dict(zip(keys, t[1:])), "ingested_at": "2026-06-01T00:00:00+00:00"}
        assert env["subject"] == "tickets/" + t[3]
        assert (env["eventType"], env["dataVersion"], env["eventTime"]) == (
            "integration.freshdesk.ticket", "1.0", "2026-06-01T00:00:00+00:00")


def test_pages_to_bronze_matches_python(spark, data_root):
    from gridhouse.operators.pages import pages_to_bronze

    for folder in _folders(data_root):
        sites = _rows(folder, "sites")
        grid = {s["grid_code"]: s["facility_id"] for s in sites if s["grid_code"] is not None}
        want = {}
        for page in _rows(folder, "grid_pages"):
            try:
                doc = json.loads(page["body"])
            except ValueError:
                continue
            data = _get(doc, "response", "data")
            if not isinstance(data, list):
                continue
            for pos, rec in enumerate(data):
                if not isinstance(rec, dict) or rec.get("type") != "D":
                    continue
                fields = [None if rec.get(k) is None else _text(rec.get(k)) for k in
                          ["period", "respondent", "respondent-name", "type", "type-name", "value", "value-units"]]
                region = page["region"]
                at = page["requested_at"]
                want[(page["page_id"], pos)] = (
                    *fields, grid.get(region, f"UNKNOWN-{region}"), region, at.strftime("%Y-%m-%dT%H:%M:%S.%f"),
                    "EIA_API", "electricity/rto/region-data", f"eia_{region}_{at:%Y%m%d_%H%M%S}", fields[5] is not None,
                )
        df = pages_to_bronze(read_table(spark, folder, "grid_pages"), read_table(spark, folder, "sites"))
        got = {(r[0], r[1]): tuple(r)[2:] for r in df.collect()}
        assert got == want, folder


def test_csv_row_hash_is_equal_exactly_for_equal_business_columns(spark, data_root):
    from datetime import datetime as dt

    from gridhouse.operators.capacity import capacity_bronze
    from gridhouse.sources.schemas import CAPACITY_CSV_COLUMNS
    from pyspark.sql import functions as F

    folder = f"{data_root}/odd"
    bronze = capacity_bronze(read_table(spark, folder, "capacity_reports"), dt(2026, 6, 1))
    per_hash = bronze.groupBy("_row_hash").agg(F.count_distinct(F.to_json(F.struct(*CAPACITY_CSV_COLUMNS), {"ignoreNullFields": "false"})).alias("n"))
    assert per_hash.where("n <> 1").count() == 0
    per_row = bronze.groupBy(F.to_json(F.struct(*CAPACITY_CSV_COLUMNS), {"ignoreNullFields": "false"})).agg(F.count_distinct("_row_hash").alias("n"))
    assert per_row.where("n <> 1").count() == 0
