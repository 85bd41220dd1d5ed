"""Approximate analytics: distinct customers per metric and day (HLL sketches),
quantiles of customers' daily values, and a compact set of recently
accepted transaction ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.operators.ingest import ARRIVAL, seen_in_history

#: HLL sketch size: 2^14 registers give about 0.8% standard error; small sets are
#: kept as exact coupon lists, so counts of a few hundred come out exact.
HLL_LG_K = 14
QUANTILES = (0.5, 0.9, 0.99)
#: Rank accuracy of percentile_approx: relative rank error at most 1/1000.
QUANTILE_ACCURACY = 1000


def active_customers(metered_rows: DataFrame) -> DataFrame:
    """Estimated distinct customers per metric and UTC date from mergeable HLL sketches."""
    return (metered_rows.groupBy("metric", F.to_date("timestamp").alias("date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).cast("bigint")
                 .alias("active_customers")))


def daily_sketches(metered_rows: DataFrame) -> DataFrame:
    """Per metric and date, the sketch itself (binary), for rolling up to weeks or months
    with ``hll_union_agg`` without rescanning events."""
    return (metered_rows.groupBy("metric", F.to_date("timestamp").alias("date"))
            .agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("sketch")))


def monthly_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers per metric and calendar month, by merging the daily
    sketches of :func:`daily_sketches` (no event is read twice)."""
    return (sketches.groupBy("metric", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("int").alias("active_days"),
                 F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("active_customers")))


def daily_quantiles(daily: DataFrame) -> DataFrame:
    """Approximate p50/p90/p99 of customers' daily values per metric and date."""
    q = F.percentile_approx(F.col("value").cast("double"), list(QUANTILES), QUANTILE_ACCURACY)
    return daily.groupBy("metric", "date").agg(F.count(F.lit(1)).alias("customers"), q.alias("_q")).select(
        "metric", "date", "customers", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def seen_fingerprints(arrivals: DataFrame, history: DataFrame) -> DataFrame:
    """Adds ``seen``: whether the history accepted an id with the same 64-bit hash in the
    30 days up to the arrival.

    The hash takes the place of an id of any length, and the history shrinks to one row
    per hash and day. No true duplicate is missed; among n ids, a new one is taken for a
    duplicate with a chance of n / 2^64.
    """
    code = F.xxhash64("transaction_id").alias("transaction_id")
    hashed = arrivals.select(*ARRIVAL, code, "received_at")
    known = history.where(F.col("transaction_id").isNotNull()).select(code, "accepted_at")
    return arrivals.join(seen_in_history(hashed, known).select(*ARRIVAL, "seen"), ARRIVAL)
