"""Approximate jobs: distinct active customers, daily value quantiles, probable duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators import approx as AP
from meterworks.operators import usage as U
from meterworks.operators.catalog import MetricCatalog
from meterworks.sources.tables import Tables


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per metric and UTC day (HLL sketches)."""
    t = Tables(spark, folder)
    return AP.active_customers(U.metered(t.usage_events, MetricCatalog.from_frame(t.metric_catalog)))


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per metric and month, merged from daily sketches."""
    t = Tables(spark, folder)
    sketches = AP.daily_sketches(U.metered(t.usage_events, MetricCatalog.from_frame(t.metric_catalog)))
    return AP.monthly_active_customers(sketches)


def approx_daily_usage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 of customers' daily values per metric and day."""
    t = Tables(spark, folder)
    return AP.daily_quantiles(U.daily_usage(t.usage_events, MetricCatalog.from_frame(t.metric_catalog)))


def approx_seen_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Valid arrivals checked against recently accepted ids with a compact filter:
    every true duplicate is flagged, plus a small share of false alarms."""
    from meterworks.plans.ingest import _ingest
    ing = _ingest(spark, folder)
    valid = ing.parsed().where(F.col("valid")).select("batch_id", "pos", "transaction_id", "received_at")
    return AP.seen_fingerprints(valid, ing.history()).select("batch_id", "pos", "transaction_id", "seen")
