"""Reports over small tables written by hand, for a Thursday."""

import datetime as dt
import json

import pytest
from helpers import default_catalog, event, frame, ms, ts

from meterworks.operators import reports as R
from meterworks.plans import detection, ingest

MS = dt.timedelta(milliseconds=1)


def slots(**share):
    """An hourly shape; ``h9=1.0`` puts everything into the hour from 9."""
    return [share.get(f"h{h}", 0.0) for h in range(24)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Customers: ``steady`` as always, ``shifted`` to other hours, ``idle``, and ``new`` ones."""
    def calls(customer, day, hour, n):
        return [event(f"{customer}-{day}-{hour}-{i}", customer, "api_request", day.replace(hour=hour, minute=i), {}) for i in range(n)]

    today = ts(2026, 12, 31)
    events = [*calls("steady", today, 9, 10), *calls("steady", ts(2026, 12, 30), 9, 4), *calls("steady", ts(2026, 12, 27), 9, 1),
              *calls("shifted", today, 9, 3), *calls("shifted", today, 10, 4), *calls("shifted", ts(2026, 12, 24), 3, 30),
              *calls("shifted", ts(2026, 12, 1), 9, 2), *calls("shifted", ts(2026, 11, 30), 9, 5),
              *calls("new", today, 0, 2), event("x", "idle", "page_view", today, {})]
    written = ts(2026, 12, 31, 6)
    baselines = [("steady", "api_calls", "thursday", slots(h9=1.0), 10.0, written), ("steady", "api_calls", "thursday", slots(h1=1.0), 1.0, written - MS),
                 ("shifted", "api_calls", "thursday", slots(h9=1.0), 7.0, written), ("shifted", "api_calls", "monday", slots(h9=1.0), 7.0, written),
                 ("idle", "api_calls", "thursday", slots(h9=1.0), 5.0, written), ("new", "api_calls", "thursday", slots(h9=1.0), 5.0, ts(2026, 10, 2))]
    path = str(tmp_path_factory.mktemp("tables"))
    for name, rows in (("usage_events", events), ("baseline_versions", baselines)):
        frame(spark, name, rows).write.parquet(f"{path}/{name}.parquet")
    default_catalog(spark).write.parquet(f"{path}/metric_catalog.parquet")
    return path


def test_usage_history_flags_dates_that_differ_from_the_baseline(spark, folder):
    found = {(r.customer_id, r.date.month, r.date.day): (int(r.total), r.is_anomaly, r.anomaly_type) for r in detection.usage_history(spark, folder).collect()}
    assert found == {
        ("steady", 12, 31): (10, False, None), ("steady", 12, 30): (4, False, None), ("steady", 12, 27): (1, False, None),
        ("shifted", 12, 31): (7, True, "pattern"), ("shifted", 12, 24): (30, True, None), ("shifted", 12, 1): (2, False, None),
        ("new", 12, 31): (2, False, None)}


def test_summary_comparison_and_dashboard_of_today(spark, folder):
    summary = {r.customer_id: (int(r.total_usage), r.anomaly_days, r.similarity_percent) for r in detection.usage_summary(spark, folder).collect()}
    assert summary == {"steady": (15, 0, 100.0), "shifted": (39, 2, 60.0), "idle": (0, 0, 0.0), "new": (2, 0, 100.0)}

    hours = {(r.customer_id, r.hour): (round(r.actual, 9), r.expected) for r in detection.pattern_comparison(spark, folder).collect()}
    assert len(hours) == 4 * 24
    assert {k: v for k, v in hours.items() if any(v)} == {
        ("steady", 9): (10, 10), ("shifted", 9): (3, 7), ("shifted", 10): (4, 0), ("idle", 9): (0, 5), ("new", 0): (2, 0)}

    documents = {r.customer_id: r for r in detection.customer_dashboard(spark, folder).collect()}
    assert {c: (r.alert, len(r.history), int(r.total_usage), r.anomaly_days, r.is_fraud, r.volume_change_percent) for c, r in documents.items()} == {
        "steady": ("all_clear", 3, 15, 0, False, 0.0), "shifted": ("fraud", 3, 39, 2, True, 0.0),
        "idle": ("no_data", 0, 0, 0, False, -100.0), "new": ("all_clear", 1, 2, 0, False, 0.0)}
    assert [h.date.day for h in documents["shifted"].history] == [1, 24, 31]
    assert documents["shifted"].baseline_pattern == slots(h9=7.0)


def test_baseline_reports(spark, folder):
    built = {r.customer_id: (r.days_used, r.weekdays) for r in detection.baseline_build_report(spark, folder).collect()}
    assert built == {"steady": (2, ["sunday", "wednesday"]), "shifted": (2, ["tuesday", "thursday"]), "idle": (0, []), "new": (0, [])}
    covered = {(r.customer_id, r.metric): (r.has_baseline, r.live_weekdays) for r in detection.baseline_coverage(spark, folder).collect()}
    assert len(covered) == 4 * 4
    assert {k: v for k, v in covered.items() if v != (False, 0)} == {
        ("steady", "api_calls"): (True, 1), ("shifted", "api_calls"): (True, 2), ("idle", "api_calls"): (True, 1)}


def test_alerts_merge_both_signals(spark):
    day = "date string, customer_id string, metric string"
    volume = spark.createDataFrame([("d", c, "m", 4.0, "critical") for c in ("both", "volume", "no baseline")], f"{day}, z_score double, severity string")
    checks = spark.createDataFrame([("d", "both", "m", True, 0.5, 0.5, 300.0), ("d", "volume", "m", True, 0.9, 0.9, 400.0), ("d", "no baseline", "m", False, 1.0, 1.0, 0.0),
                                    ("d", "pattern", "m", True, 0.89999, 0.9, 1.0), ("d", "fine", "m", True, 0.95, 0.95, 0.0), ("d", "unknown", "m", False, 0.0, 0.0, 0.0)],
                                   f"{day}, has_baseline boolean, similarity_raw double, similarity double, volume_change_percent double")
    assert {r.customer_id: tuple(r)[3:] for r in R.combined_alerts(volume, checks).collect()} == {
        "both": ("both", "critical", 4.0, 0.5, 300.0), "volume": ("volume", "critical", 4.0, 0.9, 400.0),
        "no baseline": ("volume", "critical", 4.0, None, None), "pattern": ("pattern", "warning", None, 0.9, 1.0)}


def test_arrivals_are_new_or_repeated(spark, tmp_path):
    at = ts(2026, 12, 20)

    def batch(name, arrival, *ids, sent=at):
        rows = [{"transaction_id": i, "customer_id": "a", "event_type": "api_request", "timestamp": ms(sent), "properties": {}} for i in ids]
        return name, 1, arrival, json.dumps({"events": rows})

    stored = [event("recent", "a", "api_request", at, {}, at - dt.timedelta(days=29)), event("old", "b", "api_request", at, {}, at - dt.timedelta(days=30))]
    frame(spark, "usage_events", stored).write.parquet(f"{tmp_path}/usage_events.parquet")
    batches = [batch("b1", at, "recent", "old", "twice", "twice"), batch("b2", at + MS, "twice", "other"), batch("b3", at, "early", sent=at + dt.timedelta(days=1))]
    frame(spark, "event_batches", batches).write.parquet(f"{tmp_path}/event_batches.parquet")
    found = {(r.batch_id, r.pos): r.is_new for r in ingest.dedup_events(spark, str(tmp_path)).collect()}
    first = min(p for b, p in found if b == "b1")
    assert {(b, p - first): new for (b, p), new in found.items()} == {
        ("b1", 0): False, ("b1", 1): True, ("b1", 2): True, ("b1", 3): False, ("b2", 0): False, ("b2", 1): True}
    summary = ingest.rejection_summary(spark, str(tmp_path)).collect()
    assert [(r.customer_id, r.day, r.accepted, r.duplicates, r.future, r.too_old) for r in summary] == [("a", at.date(), 3, 3, 1, 0)]
