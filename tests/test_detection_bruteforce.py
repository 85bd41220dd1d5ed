"""The pattern check and alert grades against a plain-Python replay of one day."""

import datetime as dt
import math

from meterworks.plans import detection

DAY = dt.date(2026, 12, 31)
AS_OF = dt.datetime(2026, 12, 31, 23, 59, 59, 999000)


def half_up(x, n):
    return math.floor(x * 10 ** n + 0.5) / 10 ** n


def test_fraud_check_and_alerts_match_replay(spark, sf001):
    events = spark.read.parquet(f"{sf001}/usage_events.parquet").collect()
    versions = spark.read.parquet(f"{sf001}/baseline_versions.parquet").collect()
    customers = {e.customer_id for e in events}
    slots = {c: [0.0] * 24 for c in customers}
    for e in events:
        if e.event_type == "api_request" and e.timestamp.date() == DAY:
            slots[e.customer_id][e.timestamp.hour] += 1
    live = {}
    for v in versions:
        if v.metric == "api_calls" and v.weekday == "thursday" and AS_OF - dt.timedelta(days=90) < v.updated_at <= AS_OF:
            if v.customer_id not in live or v.updated_at > live[v.customer_id].updated_at:
                live[v.customer_id] = v
    got = {r.customer_id: r for r in detection.fraud_check(spark, sf001).collect()}
    alerts = {r.customer_id: r.alert for r in detection.alert_status(spark, sf001).collect()}
    assert set(got) == customers == set(alerts)
    for c in customers:
        total = sum(slots[c])
        vec = [x / total for x in slots[c]] if total else [0.0] * 24
        row = got[c]
        assert row.current_vector == vec
        b = live.get(c)
        if b is None:
            assert (row.similarity, row.volume_change_percent, row.is_fraud, row.deviation_type) == (1.0, 0.0, False, None)
            assert alerts[c] == "all_clear"
            continue
        na = math.sqrt(sum(x * x for x in vec))
        nb = math.sqrt(sum(x * x for x in b.vector))
        s = 0.0 if na == 0 or nb == 0 else sum(x * y for x, y in zip(vec, b.vector)) / (na * nb)
        change = (total - b.avg_volume) / b.avg_volume * 100 if b.avg_volume > 0 else 0.0
        fraud = s < 0.9 and abs(change) < 50
        assert math.isclose(row.similarity, half_up(s, 3), abs_tol=1e-12)
        assert math.isclose(row.volume_change_percent, half_up(change, 1), abs_tol=1e-12)
        assert row.is_fraud == fraud and row.baseline_volume == b.avg_volume
        expected_alert = ("no_data" if row.volume_change_percent == -100 else "fraud" if fraud
                          else "pattern_warning" if row.similarity < 0.9 else "all_clear")
        assert alerts[c] == expected_alert
