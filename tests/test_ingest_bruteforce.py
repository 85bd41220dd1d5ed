"""Ingestion statuses against a plain-Python, one-arrival-at-a-time reimplementation."""

import datetime as dt
import json
import re

import pytest

from meterworks.plans import ingest

SAFE = re.compile(r"[A-Za-z0-9_-]+")
DAY_MS = 86_400_000


def utf16(s):
    return len(s.encode("utf-16-le")) // 2


def is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def envelope_ok(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None, "unreadable"
    if not isinstance(doc, dict) or not isinstance(doc.get("events"), list):
        return None, "unreadable"
    events = doc["events"]
    if not events:
        return events, "empty"
    if len(events) > 1000:
        return events, "too_many"
    for e in events:
        ok = isinstance(e, dict)
        for f, hi in (("transaction_id", 255), ("customer_id", 255), ("event_type", 100)):
            ok = ok and isinstance(e.get(f), str) and 1 <= utf16(e[f]) <= hi
        ok = ok and is_num(e.get("timestamp")) and e["timestamp"] >= 0
        p = e.get("properties") if isinstance(e, dict) else None
        ok = ok and isinstance(p, dict) and all(isinstance(v, (str, bool)) or is_num(v) for v in p.values())
        if not ok:
            return events, "bad_event"
    return events, None


def reason(e, now):
    ts = e["timestamp"]
    if ts > now + 300_000:
        return "Timestamp is in the future"
    if ts < now - 30 * DAY_MS:
        return "Timestamp is older than 30 days"
    if not SAFE.fullmatch(e["transaction_id"]):
        return "Invalid transaction_id format"
    if not SAFE.fullmatch(e["customer_id"]):
        return "Invalid customer_id format"
    for k, v in e["properties"].items():
        if isinstance(v, str) and utf16(v) > 1000:
            return f'Property "{k}" value exceeds 1000 characters'
    return None


def ms(t):
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def brute_force(batches, history):
    accepted = {}
    for tid, ingested in history:
        accepted.setdefault(tid, []).append(ms(ingested))
    out = {}
    for b in sorted(batches, key=lambda r: (r.received_at, r.batch_id)):
        now = ms(b.received_at)
        events, problem = envelope_ok(b.body)
        if problem is not None:
            for pos in (range(len(events)) if problem in ("too_many", "bad_event") else [None]):
                out[(b.batch_id, pos)] = ("rejected_batch", None)
            continue
        for pos, e in enumerate(events):
            why = reason(e, now)
            if why:
                out[(b.batch_id, pos)] = ("invalid", why)
                continue
            times = accepted.get(e["transaction_id"], [])
            if any(now - 30 * DAY_MS < a <= now for a in times):
                out[(b.batch_id, pos)] = ("duplicate", None)
            else:
                accepted.setdefault(e["transaction_id"], []).append(now)
                out[(b.batch_id, pos)] = ("accepted", None)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_statuses_match_one_at_a_time_replay(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    batches = spark.read.parquet(f"{folder}/event_batches.parquet").collect()
    history = [(r.transaction_id, r.ingested_at) for r in
               spark.read.parquet(f"{folder}/usage_events.parquet").select("transaction_id", "ingested_at").collect()]
    expected = brute_force(batches, history)
    got = {(r.batch_id, r.pos): (r.status, r.reason) for r in ingest._ingest(spark, folder).labelled().collect()}
    assert got == expected
