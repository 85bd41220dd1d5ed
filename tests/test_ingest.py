"""Batch parsing, envelope schema, business rules and deduplication."""

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from helpers import event, frame, ms, ts
from meterworks.sources import batches as SB

NOW = ts(2026, 12, 20, 12)
DAY = 86_400_000


def wire(tid="t1", cid="c1", etype="api_request", when=None, props=None):
    return {"transaction_id": tid, "customer_id": cid, "event_type": etype,
            "timestamp": ms(NOW) if when is None else when, "properties": props if props is not None else {}}


def batches(spark, bodies, received=NOW):
    rows = []
    for i, b in enumerate(bodies):
        body = b if isinstance(b, str) else json.dumps({"events": b})
        r = received[i] if isinstance(received, list) else received
        rows.append((f"b{i:03d}", i, r, body))
    return frame(spark, "event_batches", rows)


def test_schema_problems(spark):
    good = [wire()]
    df = batches(spark, [
        good, [], [wire(tid=f"t{i}") for i in range(1001)], '{"events": [1, 2', '[1]', '{"other": []}',
        [wire(), {**wire(tid="t2"), "properties": {"x": {"nested": 1}}}],
        [{**wire(), "timestamp": "1700000000000"}], [{**wire(), "timestamp": -1}],
        [wire(tid="")], [wire(tid="x" * 256)], [{**wire(), "properties": {"a": None}}],
        [{**wire(), "extra": 1}],
    ])
    got = {r.batch_id: (r.event_count, r.schema_ok, r.problem) for r in SB.check_batch_schema(df).collect()}
    assert got["b000"] == (1, True, None)
    assert got["b001"] == (0, False, "empty")
    assert got["b002"] == (1001, False, "too_many")
    assert got["b003"] == (None, False, "unreadable")
    assert got["b004"][1:] == (False, "unreadable") and got["b005"][1:] == (False, "unreadable")
    for b in ("b006", "b007", "b008", "b009", "b010", "b011"):
        assert got[b][1:] == (False, "bad_event"), b
    assert got["b012"] == (1, True, None)


def test_read_keeps_unreadable_and_empty_batches_visible(spark):
    df = batches(spark, ['{"events": [', [], [wire(), 7]])
    rows = {(r.batch_id, r.pos): r for r in SB.read_event_batches(df).collect()}
    assert rows[("b000", None)].readable is False
    assert rows[("b001", None)].readable is True
    assert rows[("b002", 0)].transaction_id == "t1" and rows[("b002", 1)].transaction_id is None


def test_empty_input_writes_no_event_files(spark, workspace):
    import os
    from meterworks.plans.ingest import write_events_table
    empty = frame(spark, "usage_events", []).select(
        "transaction_id", "customer_id", "event_type", "timestamp", "properties", "ingested_at",
        F.to_date("timestamp").alias("event_date"))
    path = f"{workspace}/events"
    write_events_table(empty, path)
    files = [f for _, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]
    assert files == []
    assert spark.read.schema(empty.schema).parquet(path).count() == 0


def test_stored_files_are_sorted_within_dates(spark, workspace):
    from meterworks.plans.ingest import write_events_table
    rows = [event(f"t{i}", f"c{i % 3}", "api_request" if i % 2 else "storage", ts(2026, 12, 1 + i % 2, i % 24), {})
            for i in range(40)]
    df = frame(spark, "usage_events", rows).select("*", F.to_date("timestamp").alias("event_date"))
    path = f"{workspace}/sorted"
    write_events_table(df, path, partitions=3)
    back = spark.read.parquet(path).select("*", F.input_file_name().alias("f")).collect()
    by_file = {}
    for r in back:
        by_file.setdefault(r.f, []).append((r.customer_id, r.event_type, r.timestamp))
    assert sum(len(v) for v in by_file.values()) == 40
    assert all(v == sorted(v) for v in by_file.values())


def test_a_body_is_parsed_once_and_its_type_not_looked_for(spark):
    from meterworks.sources.batches import check_batch_schema
    bodies = ['{"events":[]}', '{"events":{}}', '{"events":null}', '[{"events":[]}]', '"events"', "{", None, '{"events":[1]}']
    batches = frame(spark, "event_batches", [(f"b{i}", i, ts(2026, 12, 1), body) for i, body in enumerate(bodies)])
    checked = check_batch_schema(batches)
    assert [r.problem for r in checked.orderBy("batch_id").collect()] == ["empty", *["unreadable"] * 6, "bad_event"]
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(body") == 1 and "schemaOfVariant(try_variant_get(static_invoke" not in plan
