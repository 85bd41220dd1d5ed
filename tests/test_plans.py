"""Shape of the physical plans: Python never runs in batch jobs, every window is
partitioned, and metered scans push the event-type filter into Parquet."""

import contextlib
import io
import re

import pytest

from meterworks.plans import approx, billing, detection

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_rank_within_spreads_a_hot_key_and_matches_a_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from meterworks.operators.usage import rank_within
    rows = [("hot", f"d{i:04d}", i % 37) for i in range(3000)] + [(f"c{i}", f"d{i}", i % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "customer_id string, dimension_value string, value int")
    order = [F.col("value").desc(), F.col("dimension_value").asc()]
    got = rank_within(df, "customer_id", order, partitions=8)
    w = Window.partitionBy("customer_id").orderBy(*order)
    expected = df.select("*", F.row_number().over(w).alias("rank"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    hot_tasks = (df.repartitionByRange(8, F.col("customer_id"), *order)
                 .where(F.col("customer_id") == "hot").select(F.spark_partition_id()).distinct().count())
    assert hot_tasks > 1


def test_date_partitions_are_pruned(spark, workspace):
    import datetime as dt

    from helpers import default_catalog, event, frame, ts
    from meterworks.operators import usage as U
    from meterworks.operators.catalog import MetricCatalog
    from meterworks.plans.ingest import write_events_table
    from pyspark.sql import functions as F
    rows = [event(f"t{d}", "c", "api_request", ts(2026, 12, d, 5), {"bytes": d}) for d in range(1, 29)]
    df = frame(spark, "usage_events", rows).select("*", F.to_date("timestamp").alias("event_date"))
    write_events_table(df, f"{workspace}/events")
    stored = spark.read.parquet(f"{workspace}/events")
    catalog = MetricCatalog.from_frame(default_catalog(spark))
    daily = U.daily_usage(stored, catalog, ts(2026, 12, 10), ts(2026, 12, 11, 23, 59, 59, 999000))
    plan = formatted(daily)
    assert re.search(r"PartitionFilters: \[.*event_date", plan)
    assert sorted(r.date for r in daily.where("metric = 'api_calls'").collect()) == [dt.date(2026, 12, 10),
                                                                                    dt.date(2026, 12, 11)]


def test_store_opens_only_dates_whose_baselines_can_live(spark, data_dir, workspace):
    import datetime as dt

    from helpers import frame, ts
    folder = f"{data_dir}/sf0.001"
    for month in (7, 10, 12):
        built = frame(spark, "baseline_versions", [("made up", "api_calls", "monday", [1.0] + [0.0] * 23, float(month), ts(2026, month, 5))])
        detection.append_baselines(built, workspace, ts(2026, month, 5), "api_calls")
    for as_of, volume in ((ts(2026, 12, 6), 12.0), (ts(2026, 12, 4), 10.0), (ts(2027, 3, 4), 12.0), (ts(2027, 3, 5), None), (ts(2026, 10, 2), 7.0)):
        live = detection.baseline_store(spark, folder, as_of, workspace)
        assert [r.avg_volume for r in live.where("customer_id = 'made up'").collect()] == ([volume] if volume else [])
    plan = formatted(detection.baseline_store(spark, folder, ts(2026, 12, 6), workspace))
    oldest = ts(2026, 12, 6) - dt.timedelta(days=90)
    assert re.search(rf"PartitionFilters: \[.*built_on#\d+ >= {oldest.date()}", plan)


def test_work_is_not_dealt_by_event_type(spark, data_dir):
    plan = formatted(billing.uncharged_usage(spark, f"{data_dir}/sf0.001"))
    joins = re.findall(r"\(\d+\) (\w+Join)[^\n]*\nLeft keys \[1\]: \[(\w+)#", plan)
    assert {kind for kind, key in joins if key in ("event_type", "plain")} == {"BroadcastHashJoin"}


def test_hours_of_a_day_are_brought_together_before_the_vector(spark, data_dir):
    plan = formatted(detection.hourly_vectors(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"hashpartitioning\(customer_id#\d+, metric#\d+, aggregation#\d+, date#\d+, \d+\), REPARTITION_BY_COL", plan)


def test_scored_dates_are_not_held_in_a_hash_table(spark):
    import datetime as dt

    from meterworks.operators.anomaly import score_daily
    day = dt.date(2026, 12, 1)
    rows = [("c", "m", day + dt.timedelta(days=i), v) for i, v in enumerate([1, 3, 1, 3])]
    scored = score_daily(spark.createDataFrame(rows, "customer_id string, metric string, date date, value int"), day, day + dt.timedelta(days=5), 3)
    assert [(r.date.day, r.current_value, r.sample_count) for r in scored.orderBy("date").collect()] == [
        (2, 3.0, 1), (3, 1.0, 2), (4, 3.0, 3), (5, 0.0, 3), (6, 0.0, 2)]
    assert not re.search(r"Keys \[3\]: \[customer_id#\d+, metric#\d+, date#\d+\]", formatted(scored))


def test_a_metered_property_is_read_once_per_event(spark):
    from helpers import default_catalog, event, frame, ts
    from meterworks.operators import usage as U
    from meterworks.operators.catalog import MetricCatalog
    catalog = MetricCatalog.from_frame(default_catalog(spark))
    events = frame(spark, "usage_events", [event("t", "c", "compute", ts(2026, 12, 1), {"cpu_ms": "1.5"}), event("u", "c", "api_request", ts(2026, 12, 1), {"bytes": 7})])
    rows = U.metered(events, catalog)
    assert sorted((r.metric, float(r.quantity)) for r in rows.collect()) == [("api_calls", 1), ("bandwidth", 7), ("compute_time", 1.5)]
    for df in (rows, U.usage_by_hour(events, catalog)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert [plan.count(f"$['{name}']") for name in ("bytes", "cpu_ms", "gb_stored")] == [1, 1, 1]
