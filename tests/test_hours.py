"""Billing from the hourly usage table equals billing from the events."""

import random
from datetime import timedelta
from pathlib import Path

from helpers import default_catalog, event, frame, ts
from pyspark.sql import functions as F

from meterworks.operators import usage as U
from meterworks.operators.catalog import MetricCatalog
from meterworks.plans import billing, hours
from meterworks.sources.tables import Tables

MS = timedelta(milliseconds=1)
START = ts(2026, 10, 1)


def same(a, b):
    rows = sorted(map(tuple, a.collect()))
    assert rows == sorted(map(tuple, b.select(*a.columns).collect()))
    return rows


def made_up_events(rng, n, stored_on):
    """Usage at random times, many of them at the edges of hours."""
    for i in range(n):
        at = START + timedelta(hours=rng.randrange(80)) + rng.choice([0, 1, -1, 1_799_999, rng.randrange(3_600_000)]) * MS
        kind, props = rng.choice([("api_request", {"bytes": rng.randrange(99)}), ("storage", {"gb_stored": rng.randrange(99) - 50}),
                                  ("storage", {}), ("compute", {"cpu_ms": "7.5"}), ("page_view", {})])
        yield event(f"{stored_on}-{i}", rng.choice("ab"), kind, at, props, stored_on)


def test_periods_with_any_bounds(spark):
    rng = random.Random(3)
    events = frame(spark, "usage_events", list(made_up_events(rng, 400, ts(2026, 10, 5))))
    bounds = [START, START - MS, START + MS, *(START + timedelta(hours=h) + rng.choice([0, 0, -1, 1, 1_000_000]) * MS for h in range(0, 80, 6))]
    periods = frame(spark, "billing_periods", [(c, rng.choice(bounds), rng.choice(bounds)) for c in "abc" for _ in range(25)]
                    + [("a", START + 5 * MS, START + 1_800_000 * MS), ("a", START, START), ("b", START, START + timedelta(hours=1) - MS)])
    catalog = MetricCatalog.from_frame(default_catalog(spark))
    found = U.usage_from_hours(U.usage_by_hour(events, catalog), events, periods, catalog)
    assert any(r[5] for r in same(found, U.usage_for_periods(events, periods, catalog)))
    assert U.usage_from_hours(U.usage_by_hour(events, catalog), events, periods.limit(0), catalog).count() == 0


def test_refresh_meters_changed_dates_only(spark, workspace):
    rng = random.Random(4)
    catalog = MetricCatalog.from_frame(default_catalog(spark))
    days = [list(made_up_events(rng, 50, ts(2026, 10, 5 + d))) for d in range(3)]

    def refreshed(rows, catalog=catalog):
        events = frame(spark, "usage_events", rows)
        found = hours.hourly_values(events, catalog, workspace).groupBy("customer_id", "metric", "aggregation", "hour").agg(U.metric_value(qty="value").alias("value"))
        same(found, U.usage_by_hour(events, catalog))

    def metered():
        return sorted(sorted(r[0] for r in spark.read.parquet(str(p)).select(F.dayofmonth("stored_on")).collect())
                      for p in Path(workspace).glob("hourly_usage/*/done/part=*"))

    refreshed([])
    refreshed(days[0] + days[1])
    refreshed(days[0] + days[1])
    assert metered() == [[], [5, 6]]
    refreshed(days[0] + days[1][:-1] + days[2])
    assert metered() == [[], [5, 6], [6, 7]]
    # Values of a refresh that was stopped before it listed its dates don't count.
    folder = next(Path(workspace).glob("hourly_usage/*"))
    spark.read.parquet(str(next(folder.glob("values/part=*")))).write.parquet(f"{folder}/values/part=pstopped")
    refreshed(days[0] + days[1])
    refreshed(days[0], catalog.only(["api_calls"]))


def test_bills_are_the_same_and_whole_hours_are_not_read_again(spark, sf001, workspace):
    assert same(billing.billing_run(spark, sf001), billing.billing_run(spark, sf001, hours=workspace))
    t = Tables(spark, sf001)
    monthly = t.billing_periods.where((F.unix_millis("period_start") % 3_600_000 == 0) & (F.unix_millis("period_end") % 3_600_000 == 3_599_999))
    catalog = MetricCatalog.from_frame(t.metric_catalog)
    stored = hours.hourly_values(t.usage_events, catalog, workspace)
    found = U.usage_from_hours(stored, t.usage_events, monthly, catalog)
    assert "usage_events" not in found._jdf.queryExecution().optimizedPlan().toString() and not any("usage_events" in f for f in found.inputFiles())
    same(found, U.usage_for_periods(t.usage_events, monthly, catalog))
