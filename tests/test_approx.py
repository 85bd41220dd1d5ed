"""Approximate jobs against exact counts on the stored tables."""

from pyspark.sql import functions as F

from meterworks.operators import approx as AP
from meterworks.operators import usage as U
from meterworks.operators.catalog import MetricCatalog
from meterworks.plans import approx, ingest
from meterworks.sources.tables import Tables


def test_active_customers_within_error(spark, sf001):
    t = Tables(spark, sf001)
    rows = U.metered(t.usage_events, MetricCatalog.from_frame(t.metric_catalog))
    exact = rows.groupBy("metric", F.to_date("timestamp").alias("date")).agg(
        F.countDistinct("customer_id").alias("exact"))
    got = AP.active_customers(rows).join(exact, ["metric", "date"]).collect()
    assert got and all(r.active_customers == r.exact if r.exact <= 100
                       else abs(r.active_customers - r.exact) <= 0.05 * r.exact for r in got)
    monthly_exact = rows.groupBy("metric", F.trunc(F.to_date("timestamp"), "month").alias("month")).agg(
        F.countDistinct("customer_id").alias("exact"))
    monthly = approx.approx_monthly_active_customers(spark, sf001).join(monthly_exact, ["metric", "month"])
    assert all(abs(r.active_customers - r.exact) <= max(1, 0.05 * r.exact) for r in monthly.collect())


def test_quantiles_rank_bound(spark, sf001):
    t = Tables(spark, sf001)
    daily = U.daily_usage(t.usage_events, MetricCatalog.from_frame(t.metric_catalog))
    values = {}
    for r in daily.collect():
        values.setdefault((r.metric, r.date), []).append(float(r.value))
    for r in approx.approx_daily_usage_quantiles(spark, sf001).collect():
        v = sorted(values[(r.metric, r.date)])
        n = len(v)
        assert r.customers == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_seen_fingerprints_miss_no_duplicate(spark, sf001):
    exact = ingest.dedup_against_history(spark, sf001).select("batch_id", "pos", F.col("seen").alias("e"))
    got = approx.approx_seen_ids(spark, sf001).join(exact, ["batch_id", "pos"])
    assert got.where("e and not seen").count() == 0
    negatives = got.where("not e").count()
    assert got.where("seen and not e").count() <= 0.01 * negatives
