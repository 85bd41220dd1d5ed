"""One-plan replays against brute-force day-by-day loops on the stored tables."""

import datetime as dt

from pyspark.sql import functions as F

from meterworks.operators import anomaly as A
from meterworks.operators import patterns as PT
from meterworks.operators import reports as R
from meterworks.operators import usage as U
from meterworks.operators.catalog import MetricCatalog
from meterworks.plans import defaults as D
from meterworks.plans import detection
from meterworks.sources.tables import Tables

DAYS = [dt.date(2026, 12, 29), dt.date(2026, 12, 30), dt.date(2026, 12, 31)]


def as_set(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_sweep_equals_daily_zscores(spark, sf001):
    t = Tables(spark, sf001)
    catalog = MetricCatalog.from_frame(t.metric_catalog)
    events = t.usage_events
    customers = U.all_customers(events)
    sweep = A.anomaly_sweep(events, catalog, DAYS[0], DAYS[-1])
    cols = ["customer_id", "metric", "current_value", "baseline_mean", "baseline_stddev", "sample_count",
            "z_score", "severity"]
    for day in DAYS:
        one = A.zscore_anomalies(events, customers, catalog, D.start_of_day(day), D.end_of_day(day))
        assert as_set(one.where("is_anomaly"), cols) == as_set(sweep.where(F.col("date") == F.lit(day)), cols)


def test_backfill_equals_day_by_day_rebuilds(spark, sf001):
    t = Tables(spark, sf001)
    catalog = MetricCatalog.from_frame(t.metric_catalog).only("api_calls")
    events = t.usage_events
    customers = U.all_customers(events)
    vectors = PT.day_vectors(events, catalog)
    first, last = DAYS[0], DAYS[-1]
    got = detection.baseline_backfill(spark, sf001, first=first, last=last)
    versions = t.baseline_versions.where(F.col("metric") == "api_calls")
    cols = ["customer_id", "similarity", "volume_change_percent", "is_fraud", "deviation_type", "baseline_volume"]
    for day in DAYS:
        built = PT.weekday_baselines(vectors, "api_calls", day, 30).select(
            *PT.KEY, "vector", "avg_volume", F.lit(D.start_of_day(day)).cast("timestamp").alias("updated_at"))
        versions = versions.unionByName(built)
        days = PT.vectors_for_range(vectors, customers, "api_calls", day, day)
        expected = PT.pattern_check(days, PT.live_baselines(versions, D.start_of_day(day)))
        assert as_set(expected, cols) == as_set(got.where(F.col("date") == F.lit(day)), cols)


def test_threshold_counts_equal_daily_checks(spark, sf001):
    first, last = DAYS[0], DAYS[-1]
    got = {(r.signal, float(r.threshold)): tuple(r)[2:] for r in detection.threshold_tuning(spark, sf001, first, last).collect()}
    assert len(got) == 12
    customers = U.all_customers(Tables(spark, sf001).usage_events).count()
    flagged = {}
    for day in DAYS:
        scores = detection.zscore_anomalies(spark, sf001, D.start_of_day(day), D.end_of_day(day)).where("metric = 'api_calls'")
        shapes = detection.pattern_similarity(spark, sf001, first=day, last=day, as_of=D.end_of_day(day))
        for signal, rows in (("volume", scores.select("customer_id", "z_score")), ("pattern", shapes.select("customer_id", "similarity"))):
            flagged.setdefault(signal, []).extend(map(tuple, rows.collect()))
    for (signal, limit), counts in got.items():
        # Volume scores are given to two decimals; none of them lies that close to a threshold.
        hits = [c for c, x in flagged[signal] if (abs(x) >= limit if signal == "volume" else round(x, 9) < limit)]
        checked = customers * len(DAYS) if signal == "volume" else len(flagged[signal])
        assert counts == (checked, len(hits), len(set(hits)))
    assert got["pattern", 0.95][1] > 0


def test_threshold_counts_of_exact_hits_and_no_days(spark):
    scores = spark.createDataFrame([("a", 3.0), ("a", float("inf")), ("b", 2.9999999999), ("b", 2.9)], "customer_id string, score double")
    found = R.threshold_counts(scores, "volume", [3, 5], lambda score, limit: score >= limit)
    assert [tuple(r)[2:] for r in found.orderBy("threshold").collect()] == [(4, 3, 2), (4, 1, 1)]
    found = R.threshold_counts(scores.limit(0), "volume", [3, 5], lambda score, limit: score >= limit)
    assert [tuple(r)[2:] for r in found.collect()] == [(0, 0, 0)] * 2
