"""Charges by date, usage without charges, reviews and documents of invoices."""

from collections import defaultdict
from decimal import Decimal

from helpers import default_catalog, event, frame, ts
from pyspark.sql import functions as F

from meterworks.operators import usage as U
from meterworks.operators.catalog import MetricCatalog
from meterworks.plans import billing, detection


def test_daily_charges_add_up_to_invoice_lines(spark, sf001):
    charged = defaultdict(Decimal)
    for r in billing.daily_charges(spark, sf001).collect():
        charged[r.customer_id, r.period_start, r.period_end, r.metric_code] += r.charge
    lines = {(r.customer_id, r.period_start, r.period_end, r.metric_code): r.subtotal for r in billing.invoice_lines(spark, sf001).collect()}
    assert lines and all(charged[k] == lines.get(k, 0) for k in charged.keys() | lines.keys())


def test_usage_to_date(spark):
    events = frame(spark, "usage_events", [
        event("1", "a", "storage", ts(2026, 10, 1, 5), {"gb_stored": 4}), event("2", "a", "storage", ts(2026, 10, 3), {"gb_stored": 2}),
        event("3", "a", "storage", ts(2026, 10, 4), {"gb_stored": 9}), event("4", "a", "compute", ts(2026, 10, 2, 9), {"cpu_ms": 5}),
        event("5", "a", "compute", ts(2026, 10, 2, 10), {"cpu_ms": -1}), event("6", "a", "compute", ts(2026, 10, 9), {"cpu_ms": 7})])
    periods = frame(spark, "billing_periods", [("a", ts(2026, 10, 1), ts(2026, 10, 4))] * 2)
    rows = U.usage_to_date(events, periods, MetricCatalog.from_frame(default_catalog(spark))).collect()
    assert sorted((r.metric, r.date.day, int(r.value)) for r in rows) == [
        ("compute_time", 2, 4), ("storage_peak", 1, 4), ("storage_peak", 3, 4), ("storage_peak", 4, 9)]


def test_uncharged_usage_gives_the_first_reason(spark):
    day = ts(2026, 10, 5)
    events = frame(spark, "usage_events", [
        event("1", "a", "api_request", day, {"bytes": "n/a"}), event("2", "a", "api_request", day, {"bytes": 0}),
        event("3", "a", " API_Request\n", day, {}), event("4", "a", "page_view", day, {}), event("5", "b", "compute", day, {}),
        event("6", "a", "storage", day, {"gb_stored": 1}), event("6", "a", "storage", ts(2026, 10, 6), {"gb_stored": 1})])
    periods = frame(spark, "billing_periods", [("a", ts(2026, 10, 1), ts(2026, 10, 31)), ("a", ts(2026, 10, 5), ts(2026, 10, 5))])
    priced = spark.createDataFrame([("api_calls",), ("bandwidth",), ("compute_time",)], "metric_code string")
    rows = U.uncharged_usage(events, periods, MetricCatalog.from_frame(default_catalog(spark)), priced).collect()
    assert {(r.customer_id, r.event_type, r.metric, r.reason, r.events) for r in rows} == {
        ("a", "api_request", "bandwidth", "no_quantity", 1), ("a", " API_Request\n", None, "type_spelling", 1), ("a", "page_view", None, "no_metric", 1),
        ("b", "compute", "compute_time", "no_period", 1), ("a", "storage", "storage_peak", "no_price", 2)}
    assert {(r.first_at.day, r.last_at.day) for r in rows if r.events == 2} == {(5, 6)}


def test_invoice_review_counts_the_charges_of_alert_days(spark, sf001):
    rows = {(r.customer_id, r.period_start, r.period_end): r for r in billing.invoice_review(spark, sf001).collect()}
    alerts = defaultdict(set)
    for r in detection.combined_alerts(spark, sf001).collect():
        alerts[r.customer_id].add((r.date, r.alert_type != "volume"))
    charges = defaultdict(lambda: defaultdict(Decimal))
    for r in billing.daily_charges(spark, sf001).collect():
        charges[r.customer_id, r.period_start, r.period_end][r.date] += r.charge
    expected = {}
    for r in billing.unbilled_invoices(spark, sf001).collect():
        days = {d: p for d, p in alerts[r.customer_id] if r.period_start.date() <= d <= r.period_end.date()}
        key = r.customer_id, r.period_start, r.period_end
        if days:
            expected[key] = (r.invoice_id, len(days), sum(days.values()), int(100 * sum(charges[key][d] for d in days)), r.total_amount_cents)
    assert rows and {k: tuple(r)[3:] for k, r in rows.items()} == expected


def test_invoice_documents_hold_their_lines(spark, sf001):
    documents = billing.invoice_documents(spark, sf001)
    lines = billing.invoice_lines(spark, sf001)
    inside = documents.select("customer_id", "period_start", "period_end", F.explode("lines").alias("l")).select(
        "customer_id", "period_start", "period_end", "l.*").select(*lines.columns)
    assert inside.exceptAll(lines).isEmpty() and lines.exceptAll(inside).isEmpty()
    assert documents.count() == billing.invoices(spark, sf001).count()
    total = F.aggregate("lines", F.lit(0).cast("decimal(38,2)"), lambda total, line: (total + line["subtotal"]).cast("decimal(38,2)"))
    assert documents.where((total != F.col("subtotal")) | (F.size("lines") != F.col("line_count"))).isEmpty()
