"""Pricing, invoices and payment operations on small hand-built inputs."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import default_catalog, event, frame, ts
from meterworks.operators import billing as B
from meterworks.operators import pricing as P
from meterworks.operators import usage as U
from meterworks.operators.catalog import MetricCatalog, PricingCatalog

START, END = ts(2024, 1, 1), ts(2024, 1, 31, 23, 59, 59, 999000)


def default_pricing(spark):
    tiers = [(Decimal(1000), Decimal(0)), (Decimal(10000), Decimal("0.001")), (None, Decimal("0.0005"))]
    return PricingCatalog.from_frame(frame(spark, "pricing_rules", [
        ("api_calls", "tiered", "USD", None, tiers),
        ("bandwidth", "flat", "USD", Decimal("0.00001"), None),
        ("storage_peak", "flat", "USD", Decimal("0.10"), None),
        ("compute_time", "flat", "USD", Decimal("0.00001"), None),
    ]))


def usage_rows(spark, quantities):
    cat = {"api_calls": (1, "calls"), "bandwidth": (2, "bytes"), "storage_peak": (3, "GB"), "compute_time": (4, "ms")}
    rows = [("c1", START, END, m, Decimal(str(q)), cat[m][1], cat[m][0]) for m, q in quantities.items()]
    return spark.createDataFrame(rows, "customer_id string, period_start timestamp, period_end timestamp, "
                                       "metric string, value decimal(24,6), unit string, ordinal int")


def lines_for(spark, quantities):
    catalog = MetricCatalog.from_frame(default_catalog(spark))
    priced = P.attach_pricing(usage_rows(spark, quantities), default_pricing(spark))
    return P.invoice_lines(P.with_metric_names(priced, catalog))


def test_documented_invoice_total(spark):
    lines = lines_for(spark, {"api_calls": 15000, "bandwidth": 2_100_000_000, "storage_peak": 50,
                              "compute_time": 0})
    got = {r.metric_code: r.subtotal for r in lines.collect()}
    assert got == {"api_calls": Decimal("11.50"), "bandwidth": Decimal("21000.00"), "storage_peak": Decimal("5.00")}
    periods = usage_rows(spark, {"api_calls": 1}).select("customer_id", "period_start", "period_end")
    inv = P.invoices(periods, lines).collect()[0]
    assert inv.subtotal == Decimal("21016.50") and inv.line_count == 3 and inv.status == "draft"


@pytest.mark.parametrize("calls,tiers,total", [
    (1000, 1, "0.00"), (1001, 2, "0.00"), (10000, 2, "9.00"), (10001, 3, "9.00"), (1145, 2, "0.15"),
    (15000, 3, "11.50")])
def test_tier_edges(spark, calls, tiers, total):
    priced = P.attach_pricing(usage_rows(spark, {"api_calls": calls}), default_pricing(spark))
    rows = P.price_tiered(priced).orderBy("tier").collect()
    assert len(rows) == tiers
    assert all(r.line_subtotal == Decimal(total) for r in rows)
    if calls == 1001:
        assert rows[1].amount == Decimal("0.0010") and rows[1].tier_label == "1000-10000"
    if calls == 10001:
        assert rows[2].amount == Decimal("0.0005") and rows[2].tier_label == "10000+"


def test_flat_half_cent_rounds_away_from_zero(spark):
    priced = P.attach_pricing(usage_rows(spark, {"storage_peak": "0.35"}), default_pricing(spark))
    assert P.price_flat(priced).collect()[0].subtotal == Decimal("0.04")


def test_negative_usage_gives_negative_flat_and_empty_tiered_line(spark):
    lines = lines_for(spark, {"api_calls": -5, "bandwidth": -1000})
    got = {r.metric_code: (r.subtotal, len(r.tier_breakdown)) for r in lines.collect()}
    assert got == {"api_calls": (Decimal("0.00"), 0), "bandwidth": (Decimal("-0.01"), 0)}


def test_five_events_end_to_end(spark):
    t = ts(2024, 1, 15, 12)
    events = frame(spark, "usage_events", [
        event("val_001", "cust_v", "api_request", t, {"endpoint": "/users", "bytes": 1000}),
        event("val_002", "cust_v", "api_request", t, {"endpoint": "/users", "bytes": 2000}),
        event("val_003", "cust_v", "api_request", t, {"endpoint": "/orders", "bytes": 500}),
        event("val_004", "cust_v", "storage", t, {"gb_stored": 50}),
        event("val_005", "cust_v", "storage", t, {"gb_stored": 100}),
    ])
    periods = frame(spark, "billing_periods", [("cust_v", ts(2024, 1, 15, 11), ts(2024, 1, 15, 13))])
    catalog = MetricCatalog.from_frame(default_catalog(spark))
    usage = U.usage_for_periods(events, periods, catalog)
    values = {r.metric: r.value for r in usage.collect()}
    assert values == {"api_calls": Decimal(3), "bandwidth": Decimal(3500), "storage_peak": Decimal(100),
                      "compute_time": Decimal(0)}
    priced = P.attach_pricing(usage, default_pricing(spark))
    lines = P.invoice_lines(P.with_metric_names(priced, catalog))
    got = [(r.line_no, r.metric_code, r.subtotal, r.unit_price_display) for r in lines.orderBy("line_no").collect()]
    assert got == [(1, "api_calls", Decimal("0.00"), "Tiered"), (2, "bandwidth", Decimal("0.04"), "$0.00001"),
                   (3, "storage_peak", Decimal("10.00"), "$0.1")]
    inv = P.invoices(periods, lines)
    assert inv.collect()[0].subtotal == Decimal("10.04")
    ops = B.payment_operations(inv, lines).orderBy("step").collect()
    assert [o.action for o in ops] == [B.ACTION_CREATE] + [B.ACTION_ITEM] * 3 + [B.ACTION_FINALIZE, B.ACTION_SEND]
    items = [json.loads(o.payload) for o in ops[1:4]]
    assert [i["amount"] for i in items] == [0, 4, 1000]
    assert items[1]["description"] == "Bandwidth: 3,500 bytes @ $0.00001/bytes"
    assert items[0]["description"] == "API Calls: 3 calls (Tiered pricing)"
    assert items[1]["metadata"]["quantity"] == "3500"
    run = B.billing_run(inv).collect()[0]
    assert run.total_amount_cents == 1004 and run.operation_count == 6 and run.currency == "usd"
    assert run.idempotency_key.startswith(f"metering_{run.invoice_id}_cust_v_")


def test_invoice_without_usage_has_three_steps(spark):
    periods = frame(spark, "billing_periods", [("nobody", START, END)])
    empty = lines_for(spark, {"api_calls": 1}).where(F.lit(False))
    inv = P.invoices(periods, empty)
    row = inv.collect()[0]
    assert row.line_count == 0 and row.subtotal == Decimal("0.00")
    assert B.payment_operations(inv, empty).count() == 3


def test_invoice_id_is_stable(spark):
    periods = frame(spark, "billing_periods", [("c1", START, END), ("c1", START, END)])
    ids = {r.invoice_id for r in P.invoices(periods, lines_for(spark, {"api_calls": 1})).collect()}
    import hashlib
    key = f"c1:{int(START.timestamp() * 1000)}:{int(END.timestamp() * 1000)}"
    assert ids == {"inv_" + hashlib.sha256(key.encode()).hexdigest()[:16]}


def test_mixed_currencies_are_rejected(spark):
    with pytest.raises(ValueError):
        PricingCatalog.from_frame(frame(spark, "pricing_rules", [
            ("a", "flat", "USD", Decimal(1), None), ("b", "flat", "EUR", Decimal(1), None)]))


def test_overlap_sweep_matches_pairwise_count(spark):
    periods = frame(spark, "billing_periods", [
        ("c", ts(2024, 1, 1), ts(2024, 1, 31, 23, 59, 59, 999000)),
        ("c", ts(2024, 1, 31, 23, 59, 59, 999000), ts(2024, 2, 29)),
        ("c", ts(2024, 1, 10), ts(2024, 1, 12)),
        ("c", ts(2024, 1, 10), ts(2024, 1, 12)),
        ("c", ts(2024, 3, 5), ts(2024, 3, 1)),
        ("d", ts(2024, 1, 1), ts(2024, 1, 2)),
    ])
    events = frame(spark, "usage_events", [event("t1", "c", "x", ts(2024, 1, 1), {})])
    got = {(r.customer_id, r.period_start.day, r.period_start.month): (r.copies, r.inverted, r.overlaps, r.has_events)
           for r in B.check_billing_periods(periods, events).collect()}
    assert got[("c", 1, 1)] == (1, False, 2, True)
    assert got[("c", 31, 1)] == (1, False, 1, True)
    assert got[("c", 10, 1)] == (2, False, 1, True)
    assert got[("c", 5, 3)] == (1, True, 0, True)
    assert got[("d", 1, 1)] == (1, False, 0, False)
