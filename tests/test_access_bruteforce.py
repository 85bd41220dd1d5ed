"""Authentication outcomes and rate-limit decisions against a plain-Python replay."""

import datetime as dt
import json

import pytest

from meterworks.plans import access
from test_ingest_bruteforce import envelope_ok

PUBLIC = ("/health", "/v1/metrics")
PREFIXES = ("/dashboard", "/v1/dashboard", "/v1/pricing", "/v1/admin")


def intervals(changes):
    rows = {tuple(r) for r in changes}
    keys = {}
    for key, action, at, customer, name, limit in sorted(rows, key=lambda r: r[2]):
        if action == "provision" and key not in keys:
            keys[key] = [customer, 100 if limit is None else limit, at, None]
    for key, action, at, *_ in sorted(rows, key=lambda r: r[2]):
        if action == "revoke" and key in keys and at >= keys[key][2] and keys[key][3] is None:
            keys[key][3] = at
    return keys


def replay(requests, changes, batches):
    keys = intervals(changes)
    verdicts = {}
    customers = {}
    for b in batches:
        events, problem = envelope_ok(b.body)
        verdicts[b.batch_id] = problem is None
        names = []
        if events:
            names = [e.get("customer_id") for e in events
                     if isinstance(e, dict) and isinstance(e.get("customer_id"), str)]
        customers[b.batch_id] = names
    outcome, counted = {}, []
    for r in requests:
        path = r.url.split("?", 1)[0]
        k = keys.get(r.key_hash)
        valid = k is not None and k[2] <= r.requested_at and (k[3] is None or r.requested_at < k[3])
        owner = k[0] if valid else None
        if path in PUBLIC or path.startswith(PREFIXES):
            res = (200, "public")
        elif not r.key_hash:
            res = (401, "missing_key")
        elif not valid:
            res = (401, "invalid_key")
        elif (r.query_customer_id and r.query_customer_id != owner) or \
                (r.body_customer_id and r.body_customer_id != owner):
            res = (403, "wrong_customer")
        elif r.batch_id is not None and owner is not None and \
                any(c != owner for c in customers.get(r.batch_id, [])):
            res = (403, "wrong_customer")
        else:
            res = (200, "allowed")
        outcome[r.request_id] = (owner, *res)
        bad_post = r.method == "POST" and path == "/v1/events" and verdicts.get(r.batch_id) is False
        if res[1] == "allowed" and not bad_post:
            counted.append((r.requested_at, r.request_id, owner, k[1]))
    decisions = {}
    seen = {}
    for t, rid, owner, limit in sorted(counted, key=lambda x: (x[0], x[1])):
        s = int(t.replace(tzinfo=dt.timezone.utc).timestamp())
        mine = seen.setdefault(owner, [])
        mine.append(s)
        n = sum(1 for x in mine if s - 59 <= x <= s)
        decisions[rid] = (owner, n, limit, n <= limit, max(0, limit - n))
    return outcome, decisions


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_access_matches_replay(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    def read(name):
        return spark.read.parquet(f"{folder}/{name}.parquet").collect()
    outcome, decisions = replay(read("api_requests"), read("api_key_changes"), read("event_batches"))
    got = {r.request_id: (r.customer_id, r.status, r.outcome)
           for r in access.authorize_requests(spark, folder).collect()}
    assert got == outcome
    got = {r.request_id: (r.customer_id, r.window_count, r.rate_limit, r.allowed, r.remaining)
           for r in access.rate_limit_audit(spark, folder).collect()}
    assert got == decisions
