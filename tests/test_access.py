"""Key validity, authentication outcomes and the trailing-minute rate limit."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import frame, ts
from meterworks.operators import access as X

T0 = ts(2026, 12, 1, 10)


def counted(spark, seconds, limit=2, customer="c"):
    rows = [(i, customer, T0 + dt.timedelta(seconds=s, milliseconds=i), limit) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "request_id long, customer_id string, requested_at timestamp, rate_limit int")


def test_rate_limit_example(spark):
    out = {r.request_id: r for r in X.rate_limit(counted(spark, [0, 0, 0, 59, 60, 60, 120])).collect()}
    assert [out[i].window_count for i in range(7)] == [1, 2, 3, 4, 2, 3, 1]
    assert [i for i in range(7) if not out[i].allowed] == [2, 3, 5]
    assert out[3].remaining == 0 and out[0].remaining == 1 and out[0].reset_in_seconds == 60


def test_rate_limit_crosses_hour_buckets_like_a_full_scan(spark):
    # Seconds chosen around the hour boundary of the epoch second count.
    base = 3600 - (int(T0.timestamp()) % 3600)
    seconds = [base - 61, base - 59, base - 30, base - 1, base, base, base + 1, base + 58, base + 59, base + 200]
    out = {r.request_id: r.window_count for r in X.rate_limit(counted(spark, seconds, limit=100)).collect()}
    whole = [int(T0.timestamp()) + s for s in seconds]
    expected = [sum(1 for j in range(i + 1) if whole[i] - 59 <= whole[j] <= whole[i]) for i in range(len(seconds))]
    assert [out[i] for i in range(len(seconds))] == expected


def key_changes(spark):
    return frame(spark, "api_key_changes", [
        ("k1", "provision", ts(2026, 1, 1), "c1", "prod", None),
        ("k1", "provision", ts(2026, 1, 1), "c1", "prod", None),
        ("k2", "provision", ts(2026, 1, 1), "c2", "prod", 5),
        ("k2", "revoke", ts(2026, 6, 1), None, None, None),
        ("k3", "revoke", ts(2026, 6, 1), None, None, None),
        ("k4", "provision", ts(2027, 1, 1), "c4", "later", 7),
    ])


def test_key_validity(spark):
    got = {r.key_hash: r for r in X.key_validity(key_changes(spark)).collect()}
    assert set(got) == {"k1", "k2", "k4"}
    assert got["k1"].rate_limit == 100 and got["k1"].valid_to is None
    assert got["k2"].valid_to == dt.datetime(2026, 6, 1) and got["k2"].rate_limit == 5


def test_authorization_outcomes(spark):
    t = ts(2026, 12, 1)
    requests = frame(spark, "api_requests", [
        (1, t, "GET", "/v1/usage?customer_id=c1", None, "c1", None, None),
        (2, t, "GET", "/v1/usage", "nope", None, None, None),
        (3, t, "GET", "/v1/usage?customer_id=c2", "k1", "c2", None, None),
        (4, t, "GET", "/v1/usage?customer_id=c1", "k1", "c1", None, None),
        (5, t, "GET", "/health?x=1", None, None, None, None),
        (6, t, "GET", "/v1/pricingplans", None, None, None, None),
        (7, t, "GET", "/V1/usage", "k2", None, None, None),
        (8, t, "GET", "/v1/usage", "", None, None, None),
        (9, t, "POST", "/v1/events", "k1", None, "c1", "b1"),
    ])
    batch_events = spark.createDataFrame([("b1", "c1"), ("b1", "C1")], "batch_id string, customer_id string")
    keyed = X.with_keys(requests, X.key_validity(key_changes(spark)))
    scope = X.batch_scope(keyed, X.batch_customers(batch_events))
    authorized = X.authorize(X.with_scope(keyed, X.batch_customers(batch_events)))
    got = {r.request_id: (r.status, r.outcome) for r in authorized.collect()}
    assert got == {1: (401, "missing_key"), 2: (401, "invalid_key"), 3: (403, "wrong_customer"),
                   4: (200, "allowed"), 5: (200, "public"), 6: (200, "public"), 7: (401, "invalid_key"),
                   8: (401, "missing_key"), 9: (403, "wrong_customer")}
    s = scope.collect()[0]
    assert (s.key_customer_id, s.foreign_events, s.rejected) == ("c1", 1, True)
    revoked = X.revoked_attempts(keyed).collect()
    assert [(r.request_id, r.state) for r in revoked] == [(7, "revoked")]
    assert revoked[0].seconds_off == int((t - ts(2026, 6, 1)).total_seconds())
