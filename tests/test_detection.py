"""Volume z-scores and time-of-day pattern checks on hand-built days."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from helpers import default_catalog, event, frame, ts
from meterworks.operators import anomaly as A
from meterworks.operators import patterns as PT
from meterworks.operators import reports as R
from meterworks.operators import usage as U
from meterworks.operators.catalog import MetricCatalog

DAY_SHAPE = [4, 3, 2, 1, 1, 3, 9, 20, 44, 60, 62, 58, 50, 55, 61, 57, 48, 36, 24, 18, 14, 10, 7, 5]
NIGHT_SHAPE = DAY_SHAPE[12:] + DAY_SHAPE[:12]  # twelve hours later


def bandwidth_only(spark):
    return MetricCatalog.from_frame(default_catalog(spark)).only("bandwidth")


@pytest.mark.parametrize("baseline,current,z,severity", [
    ([800, 1000, 1200], 5000, 20.0, "critical"),
    ([800, 1000, 1200], 1600, 3.0, "critical"),
    ([800, 1000, 1200], 1398, 1.99, "warning"),
    ([800, 1000, 1200], 1394, 1.97, "normal"),
    ([800, 1000, 1200], 0, -5.0, "critical"),
    ([10, 10], 10, 0.0, "normal"),
    ([10, 10], 9, -math.inf, "critical"),
    ([10], 11, math.inf, "critical"),
    ([], 500, 0.0, "normal"),
])
def test_zscore_table(spark, baseline, current, z, severity):
    day = dt.date(2026, 12, 31)
    rows = [event(f"b{i}", "c", "api_request", ts(2026, 12, 30 - i, 12), {"bytes": v})
            for i, v in enumerate(baseline)]
    if current:
        rows.append(event("cur", "c", "api_request", ts(2026, 12, 31, 9), {"bytes": current}))
    rows.append(event("other", "c", "page_view", ts(2026, 12, 31, 1), {}))
    events = frame(spark, "usage_events", rows)
    got = A.zscore_anomalies(events, U.all_customers(events), bandwidth_only(spark),
                             ts(2026, 12, 31), ts(2026, 12, 31, 23, 59, 59, 999000)).collect()[0]
    assert got.z_score == z and got.severity == severity and got.is_anomaly == (severity == "critical")
    assert got.sample_count == len(baseline)
    sweep = A.scored_days(events, bandwidth_only(spark), day, day).collect()
    if baseline:
        assert sweep[0].z_score == z and sweep[0].severity == severity
    else:
        assert sweep == []


def test_documented_baseline_statistics(spark):
    rows = [event(f"b{i}", "c", "api_request", ts(2026, 12, 28 + i, 5), {"bytes": v})
            for i, v in enumerate([800, 1000, 1200])]
    events = frame(spark, "usage_events", rows)
    got = A.volume_baseline(events, U.all_customers(events), bandwidth_only(spark), ts(2026, 12, 31)).collect()[0]
    assert (got.baseline_mean, got.baseline_stddev, got.sample_count) == (1000.0, 200.0, 3)


def shaped_day(day: dt.date, shape, scale=1000, prefix="e"):
    return [event(f"{prefix}{day}{h}", "c", "api_request", ts(day.year, day.month, day.day, h), {"bytes": w * scale})
            for h, w in enumerate(shape)]


def check(spark, rows, with_baseline=True):
    day = dt.date(2026, 12, 31)
    events = frame(spark, "usage_events", rows + [event("anchor", "c", "page_view", ts(2026, 12, 1), {})])
    cat = bandwidth_only(spark)
    total = sum(DAY_SHAPE) * 1000
    versions = frame(spark, "baseline_versions", [
        ("c", "bandwidth", "thursday", [w / sum(DAY_SHAPE) for w in DAY_SHAPE], float(total), ts(2026, 12, 20))]
        if with_baseline else [])
    days = PT.vectors_for_range(PT.day_vectors(events, cat), U.all_customers(events), "bandwidth", day, day)
    checked = PT.pattern_check(days, PT.live_baselines(versions, ts(2026, 12, 31, 23, 59, 59, 999000)))
    row = checked.collect()[0]
    alert = R.alert_grade(checked).collect()[0].alert
    return row, alert


@pytest.mark.parametrize("shape,scale,similarity,change,fraud,deviation,alert", [
    (DAY_SHAPE, 1000, 1.0, 0.0, False, None, "all_clear"),
    (NIGHT_SHAPE, 1000, 0.21, 0.0, True, "pattern", "fraud"),
    (NIGHT_SHAPE, 2000, 0.21, 100.0, False, "both", "pattern_warning"),
    (DAY_SHAPE, 2000, 1.0, 100.0, False, "volume", "all_clear"),
    (None, 0, 0.0, -100.0, False, "both", "no_data"),
])
def test_pattern_table(spark, shape, scale, similarity, change, fraud, deviation, alert):
    rows = shaped_day(dt.date(2026, 12, 31), shape, scale) if shape else []
    row, got_alert = check(spark, rows)
    assert (row.similarity, row.volume_change_percent, row.is_fraud, row.deviation_type) == \
        (similarity, change, fraud, deviation)
    assert row.fraud_type == ("pattern" if fraud else None)
    assert got_alert == alert


def test_no_baseline_reads_all_clear(spark):
    row, alert = check(spark, shaped_day(dt.date(2026, 12, 31), NIGHT_SHAPE), with_baseline=False)
    assert (row.similarity, row.volume_change_percent, row.is_fraud, row.baseline_volume) == (1.0, 0.0, False, 0.0)
    assert row.baseline_vector == [0.0] * 24 and alert == "all_clear"


def test_vector_normalises_and_weekday(spark):
    events = frame(spark, "usage_events", shaped_day(dt.date(2026, 12, 31), DAY_SHAPE))
    v = PT.day_vectors(events, bandwidth_only(spark)).collect()[0]
    assert v.weekday == "thursday" and v.total_count == sum(DAY_SHAPE) * 1000
    assert abs(sum(v.vector) - 1.0) < 1e-12


def test_live_baseline_last_write_wins_within_ttl(spark):
    vec = [1.0 / 24] * 24
    versions = frame(spark, "baseline_versions", [
        ("c", "m", "monday", vec, 1.0, ts(2026, 12, 1)),
        ("c", "m", "monday", vec, 2.0, ts(2026, 12, 20)),
        ("c", "m", "tuesday", vec, 3.0, ts(2026, 9, 1)),
    ])
    live = PT.live_baselines(versions, ts(2026, 12, 31)).collect()
    assert [(r.weekday, r.avg_volume) for r in live] == [("monday", 2.0)]


def test_rolling_builds_equal_single_builds(spark):
    rows = []
    for d in range(1, 32):
        day = dt.date(2026, 12, d)
        rows += shaped_day(day, DAY_SHAPE if d % 3 else NIGHT_SHAPE, scale=d, prefix=f"x{d}-")
    events = frame(spark, "usage_events", rows)
    cat = bandwidth_only(spark)
    vectors = PT.day_vectors(events, cat)
    rolled = PT.rolling_weekday_baselines(vectors, "bandwidth", dt.date(2026, 12, 20), dt.date(2026, 12, 31), 10)
    for today in (dt.date(2026, 12, 20), dt.date(2026, 12, 27), dt.date(2026, 12, 31)):
        single = {r.weekday: r for r in PT.weekday_baselines(vectors, "bandwidth", today, 10).collect()}
        got = {r.weekday: r for r in rolled.where(F.col("date") == F.lit(today)).collect()}
        assert got.keys() == single.keys()
        for wd, r in got.items():
            assert r.days_used == single[wd].days_used
            assert r.avg_volume == pytest.approx(single[wd].avg_volume)
            assert r.vector == pytest.approx(single[wd].vector)
