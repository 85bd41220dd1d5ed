"""Stateful stream operators on hand-built rows spread over several micro-batches."""

import datetime as dt
import json
import time
import uuid

from helpers import default_catalog, event, frame, ts
from meterworks.operators import access as X
from meterworks.operators.catalog import MetricCatalog
from meterworks.sources.tables import SCHEMAS
from meterworks.streaming import read_files, run
from meterworks.streaming import stateful as S
from meterworks.streaming import usage as SU

T0 = ts(2026, 12, 1, 10)


def land(spark, df, path):
    df.coalesce(1).write.mode("append").parquet(path)
    time.sleep(0.05)


def test_rate_limit_state_carries_across_batches(spark, workspace):
    seconds = [0, 0, 0, 59, 60, 60, 120]
    rows = [(i, "c", T0 + dt.timedelta(seconds=s, milliseconds=i), 2) for i, s in enumerate(seconds)]
    counted = spark.createDataFrame(rows, "request_id long, customer_id string, requested_at timestamp, rate_limit int")
    name = f"rl_{uuid.uuid4().hex[:6]}"
    query = (S.rate_limit(_as_stream(spark, counted, f"{workspace}/counted")).writeStream.format("memory").queryName(name)
             .outputMode("append").trigger(availableNow=True).start())
    run(query)
    got = {r.request_id: r.window_count for r in spark.table(name).collect()}
    assert [got[i] for i in range(7)] == [1, 2, 3, 4, 2, 3, 1]


def test_rate_limit_decides_many_customers_in_one_call_as_in_batch(spark, workspace):
    calls = spark.sparkContext.accumulator(0)

    def counting(*args):
        calls.add(1)
        return decide(*args)
    rows = [(i, f"c{i % 40}" if i % 40 else None, T0 + dt.timedelta(minutes=55, milliseconds=i * 997), 3) for i in range(600)]
    schema = "request_id long, customer_id string, requested_at timestamp, rate_limit int"
    for part in (rows[:350], rows[350:]):
        land(spark, spark.createDataFrame(part, schema), f"{workspace}/counted")
    decide, S._rate_group = S._rate_group, counting
    try:
        stream = S.rate_limit(read_files(spark, f"{workspace}/counted", spark.createDataFrame(rows, schema).schema))
        run(stream.writeStream.format("parquet").option("path", f"{workspace}/out").option("checkpointLocation", f"{workspace}/ckpt")
            .trigger(availableNow=True).start())
    finally:
        S._rate_group = decide
    got = spark.read.parquet(f"{workspace}/out")
    assert sorted(map(str, got.collect())) == sorted(map(str, X.rate_limit(spark.createDataFrame(rows, schema)).select(*got.columns).collect()))
    assert 0 < calls.value < 60  # 40 customers over ten minutes


def _as_stream(spark, df, path):
    """Rows of ``df`` landed one file per row, in request order, read two files per micro-batch."""
    for r in sorted(df.collect(), key=lambda x: x.request_id):
        land(spark, spark.createDataFrame([r], df.schema), path)
    return read_files(spark, path, df.schema, files_per_trigger=2)


def test_hourly_usage_drops_only_rows_that_are_too_late(spark, workspace):
    path, work = f"{workspace}/events", f"{workspace}/usage"
    old = T0 - SU.LATENESS
    ms1 = dt.timedelta(milliseconds=1)

    def sent(*rows):
        land(spark, frame(spark, "usage_events", [event(i, "c", "api_request", when, {"bytes": size}, T0)
                                                  for i, when, size in rows]), path)
    sent(("a", T0, 1), ("b", old - ms1, 2))
    sent(("c", old - ms1, 4), ("d", old, 8), ("e", T0, 16), ("f", T0 + dt.timedelta(hours=2), 32))
    sent(("g", old, 64), ("h", T0 + ms1, 128))
    catalog = MetricCatalog.from_frame(default_catalog(spark)).only("bandwidth")
    run(SU.hourly_usage_stream(read_files(spark, path, SCHEMAS["usage_events"]), catalog, work, f"{workspace}/ckpt"))
    got = {r.hour_start.timestamp(): int(r.value) for r in SU.hourly_values(spark, work).collect()}
    hour = dt.timedelta(hours=1)
    start = (old - ms1).replace(minute=0, second=0, microsecond=0)
    assert got == {start.timestamp(): 10, T0.timestamp(): 145, (T0 + 2 * hour).timestamp(): 32}
