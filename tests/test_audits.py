"""Checks of what was billed and stored: price changes, ledger differences, events billed
twice, quarantined events and an archive that can be replayed."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import default_catalog, event, frame, ms, ts
from meterworks.operators import billing as B
from meterworks.plans import billing, ingest
from meterworks.sources.archive import written_archive

START, END = ts(2026, 12, 1), ts(2027, 1, 31)
PRICES = [("bandwidth", "flat", "USD", Decimal("1"), None)]


@pytest.fixture()
def tables(spark, workspace):
    """Writes hand-built tables to a new folder and returns it."""
    def write(**given):
        default_catalog(spark).write.parquet(f"{workspace}/metric_catalog.parquet")
        for name, rows in given.items():
            frame(spark, name, rows).write.parquet(f"{workspace}/{name}.parquet")
        return workspace
    return write


def test_copies_are_billed_once_in_the_audit(spark, tables):
    day = dt.timedelta(days=1)

    def sent(tid, customer, size, after):
        return event(tid, customer, "api_request", START + day, {"bytes": size}, START + after * day)
    folder = tables(
        usage_events=[sent("a", "c1", 5, 1), sent("a", "c1", 7, 10), sent("a", "c2", 9, 30), sent("a", "c1", 11, 31),
                      sent("b", "c2", 3, 1), sent("c", "c3", 2, 1), sent("d", "c4", 4, 2), sent("d", "c4", 4, 2)],
        billing_periods=[(c, START, END) for c in ("c1", "c2", "c3", "c4", "c4")], pricing_rules=PRICES)
    got = {r.customer_id: tuple(r)[3:] for r in billing.double_billing_audit(spark, folder).collect()}
    assert got == {"c1": (1, 2300, 1600, 700), "c2": (1, 1200, 300, 900), "c4": (1, 800, 400, 400)}


def test_no_copies_give_no_audit_rows(spark, tables):
    folder = tables(usage_events=[event("a", "c1", "api_request", START, {"bytes": 5})],
                    billing_periods=[("c1", START, END)], pricing_rules=PRICES)
    assert billing.double_billing_audit(spark, folder).collect() == []


def test_price_change_of_each_period(spark, tables):
    folder = tables(
        usage_events=[event("a", "c1", "api_request", START, {"bytes": 1_000_000})],
        billing_periods=[("c1", START, END), ("idle", START, END)], pricing_rules=PRICES)
    got = {r.customer_id: tuple(r)[3:] for r in billing.price_change_impact(spark, folder).collect()}
    assert got == {"c1": (Decimal("1000000.00"), Decimal("10.00"), Decimal("-999990.00")),
                   "idle": (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))}


def test_same_prices_change_nothing(spark, sf001):
    current = billing._Billing(spark, sf001).pricing
    same = billing.price_change_impact(spark, sf001, current)
    assert same.count() > 0 and same.where("change != 0").count() == 0


def test_ledger_differences_use_the_latest_record(spark, tables):
    events = [event(c, c, "api_request", START, {"bytes": 5}) for c in ("same", "changed", "renamed")]
    folder = tables(usage_events=events, pricing_rules=PRICES,
                    billing_periods=[(c, START, END) for c in ("same", "changed", "renamed", "idle")])
    ids = {r.customer_id: r.invoice_id for r in billing.billing_run(spark, folder).collect()}
    first, later = ts(2027, 2, 1), ts(2027, 2, 2)
    frame(spark, "billed_invoices", [
        (ids["same"], "same", START, END, first, 1), (ids["same"], "same", START, END, later, 500),
        (ids["changed"], "changed", START, END, first, 400), (ids["changed"], "changed", START, END, first, 400),
        ("old", "renamed", START, END, first, 500), (ids["idle"], "idle", START, END, first, 20),
    ]).write.parquet(f"{folder}/billed_invoices.parquet")
    rows = billing.ledger_reconcile(spark, folder).collect()
    assert {r.customer_id: (r.recorded_invoice_id, r.total_amount_cents, r.difference_cents) for r in rows} == {
        "changed": (ids["changed"], 500, 100), "renamed": ("old", 500, 0), "idle": (ids["idle"], 0, -20)}


NOW = ts(2026, 12, 20, 12)


def body(*ids, props=None):
    return json.dumps({"events": [{"transaction_id": i, "customer_id": "c1", "event_type": "api_request",
                                   "timestamp": ms(NOW), "properties": props or {}} for i in ids]})


def test_invalid_events_go_to_the_quarantine(spark, tables):
    folder = tables(event_batches=[("b1", 1, NOW, body("ok", "not ok"))])
    judged = ingest.validate_events(spark, folder, workspace=f"{folder}/out")
    kept = spark.read.parquet(f"{folder}/out/invalid_events").collect()
    assert judged.count() == 2 and [(r.transaction_id, r.reason, r.customer_id) for r in kept] == [
        ("not ok", "Invalid transaction_id format", "c1")]


def test_written_archive_comes_back_through_replay(spark, tables):
    props = {"bytes": 5, "zone": "a \"b\"", "hot": True}
    folder = tables(event_batches=[("b1", 1, NOW, body("t1", "t2", props=props)), ("b2", 2, NOW, body("t3", "t1"))],
                    usage_events=[])
    ingest.archive_events(spark, folder, workspace=f"{folder}/first", run_id="r")
    archive = written_archive(spark, f"{folder}/first/archive")
    assert {r.object_key for r in archive.collect()} == {f"events/2026/12/20/{b}.json" for b in ("b1", "b2")}
    again = ingest.replay_archive(spark, folder, workspace=f"{folder}/second", archive=archive)
    assert {(r.transaction_id, r.status) for r in again.collect()} == {(t, "accepted") for t in ("t1", "t2", "t3")}

    def stored(name):
        rows = spark.read.parquet(f"{folder}/{name}/events").collect()
        return sorted((r.transaction_id, r.customer_id, r.event_type, r.timestamp, sorted(json.loads(r.properties).items()))
                      for r in rows)
    assert stored("first") == stored("second")


def test_later_runs_read_accepted_ids_by_date(spark, tables):
    folder = tables(event_batches=[("b1", 1, NOW, body("t1"))], usage_events=[])
    first = ingest.ingest_event_batches(spark, folder, workspace=f"{folder}/out", run_id="one").collect()
    again = ingest.ingest_event_batches(spark, folder, workspace=f"{folder}/out", run_id="two").collect()
    assert [r.status for r in first] == ["accepted"] and [r.status for r in again] == ["duplicate"]
    ids = ingest.earlier_ids(spark, f"{folder}/out", F.col("run_id") == "two", NOW, NOW)
    assert [r.transaction_id for r in ids.collect()] == ["t1"]
    assert ingest.earlier_ids(spark, f"{folder}/out", F.lit(False), NOW + dt.timedelta(days=40),
                              NOW + dt.timedelta(days=41)).count() == 0


def test_unbilled_keeps_unrecorded_runs_only(spark):
    run = spark.createDataFrame([("k1", 1), ("k2", 2)], "idempotency_key string, n int")
    ledger = spark.createDataFrame([("k1",), ("k1",)], "idempotency_key string")
    assert [r.n for r in B.unbilled(run, ledger).collect()] == [2]
