"""Volume anomalies: daily baselines and z-score grading.

Samples are daily metric values; idle days are not samples. The sweep scores
every customer, metric and day of a range in one plan: days are aggregated
first, then a range window over day numbers gives each day the statistics of
the N days before it, so the windows hold one row per day, never raw events.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.numbers import QTY, half_up
from meterworks.operators.catalog import MetricCatalog
from meterworks.operators.usage import events_between, metered

WARNING_SHARE = 0.66


def _stats(value: Column) -> list[Column]:
    """count, exact-when-equal mean and sample deviation of a value column, as aggregates
    (usable with ``.over(window)``)."""
    return [F.count(value), F.sum(value), F.stddev_samp(value.cast("double")), F.min(value), F.max(value)]


def _baseline_cols(n: Column, total: Column, sd: Column, lo: Column, hi: Column) -> list[Column]:
    """Mean from the exact decimal sum (one rounding, independent of row order)."""
    equal = lo == hi
    mean = F.when(n == 0, F.lit(0.0)).when(equal, lo.cast("double")).otherwise(
        total.cast("double") / n.cast("double"))
    stddev = F.when((n < 2) | equal, F.lit(0.0)).otherwise(sd)
    return [mean.alias("baseline_mean"), stddev.alias("baseline_stddev"), n.cast("int").alias("sample_count"),
            F.when(n > 0, lo).alias("_lo")]


def grade(current: Column, mean: Column, stddev: Column, n: Column, exact_mean: Column,
          threshold: float) -> tuple[Column, Column]:
    """z-score and severity. No samples: z = 0. Zero deviation: 0 when the value equals
    the (exact) mean, else signed infinity."""
    cur = current.cast("double")
    z = (F.when(n == 0, F.lit(0.0))
         .when(stddev == 0, F.when(current == exact_mean, F.lit(0.0))
               .when(current > exact_mean, F.lit(float("inf"))).otherwise(F.lit(float("-inf"))))
         .otherwise((cur - mean) / stddev))
    severity = (F.when(F.abs(z) >= threshold, F.lit("critical"))
                .when(F.abs(z) >= WARNING_SHARE * threshold, F.lit("warning")).otherwise(F.lit("normal")))
    return z, severity


def _customer_metric_grid(customers: DataFrame, catalog: MetricCatalog) -> DataFrame:
    return customers.select("customer_id", F.explode(F.array(*[F.lit(c) for c in catalog.codes])).alias("metric"))


def _daily(events: DataFrame, catalog: MetricCatalog, start, end, half_open: bool) -> DataFrame:
    rows = metered(events_between(events, start, end, "half_open" if half_open else "closed"), catalog)
    return (rows.groupBy("customer_id", "metric", "aggregation", F.to_date("timestamp").alias("date"))
            .agg(F.when(F.col("aggregation") == "MAX", F.max("quantity")).otherwise(F.sum("quantity"))
                 .cast(QTY).alias("value")).drop("aggregation"))


def volume_baseline(events: DataFrame, customers: DataFrame, catalog: MetricCatalog,
                    period_start: _dt.datetime, days: int = 30) -> DataFrame:
    """Mean, sample deviation and count of daily values in [start - days, start)."""
    if not 1 <= days <= 365:
        raise ValueError("baseline_days must be 1-365")
    daily = _daily(events, catalog, period_start - _dt.timedelta(days=days), period_start, half_open=True)
    stats = daily.groupBy("customer_id", "metric").agg(
        *[c.alias(a) for c, a in zip(_stats(F.col("value")), ["_n", "_avg", "_sd", "_lo", "_hi"])])
    j = _customer_metric_grid(customers, catalog).join(stats, ["customer_id", "metric"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    return j.select("customer_id", "metric", *_baseline_cols(n, F.col("_avg"), F.col("_sd"),
                                                             F.col("_lo"), F.col("_hi")))


def zscore_anomalies(events: DataFrame, customers: DataFrame, catalog: MetricCatalog,
                     period_start: _dt.datetime, period_end: _dt.datetime, days: int = 30,
                     threshold: float = 3.0) -> DataFrame:
    """Each customer's metric value over a closed period scored against its daily baseline."""
    if not 1 <= threshold <= 10:
        raise ValueError("threshold must be 1-10")
    base = volume_baseline(events, customers, catalog, period_start, days)
    rows = metered(events_between(events, period_start, period_end), catalog)
    cur = (rows.groupBy("customer_id", "metric", "aggregation")
           .agg(F.when(F.col("aggregation") == "MAX", F.max("quantity")).otherwise(F.sum("quantity"))
                .cast(QTY).alias("_cur")).drop("aggregation"))
    j = base.join(cur, ["customer_id", "metric"], "left")
    current = F.coalesce(F.col("_cur"), F.lit(0).cast(QTY))
    units = F.create_map(*[x for m in catalog.metrics for x in (F.lit(m.code), F.lit(m.unit))])
    z, severity = grade(current, F.col("baseline_mean"), F.col("baseline_stddev"), F.col("sample_count"),
                        F.coalesce(F.col("_lo"), F.lit(0)), threshold)
    return j.select(
        "customer_id", "metric", F.lit(period_start).cast("timestamp").alias("period_start"),
        F.lit(period_end).cast("timestamp").alias("period_end"), current.cast("double").alias("current_value"),
        half_up(F.col("baseline_mean"), 2).alias("baseline_mean"),
        half_up(F.col("baseline_stddev"), 2).alias("baseline_stddev"), "sample_count",
        half_up(z, 2).alias("z_score"), (severity == "critical").alias("is_anomaly"), severity.alias("severity"),
        F.element_at(units, F.col("metric")).alias("unit"))


SWEEP_COLUMNS = ["customer_id", "metric", "date", "current_value", "baseline_mean", "baseline_stddev",
                 "sample_count", "z_score", "severity"]


def scored_days(events: DataFrame, catalog: MetricCatalog, first: _dt.date, last: _dt.date,
                days: int = 30, threshold: float = 3.0) -> DataFrame:
    """Every (customer, metric, date) of [first, last] that has at least one baseline
    sample, scored; days without samples always grade normal and are left out."""
    lo = _dt.datetime(first.year, first.month, first.day, tzinfo=_dt.timezone.utc) - _dt.timedelta(days=days)
    hi = _dt.datetime(last.year, last.month, last.day, tzinfo=_dt.timezone.utc) + _dt.timedelta(days=1)
    return score_daily(_daily(events, catalog, lo, hi, half_open=True), first, last, days, threshold)


def score_daily(daily: DataFrame, first: _dt.date, last: _dt.date, days: int = 30,
                threshold: float = 3.0) -> DataFrame:
    """Score daily values (customer_id, metric, date, value) for every date of [first, last].

    A range window over day numbers gives each date the statistics of the
    ``days`` dates before it. A date spine is added only for pairs with data, so
    idle days inside the range are scored with a current value of 0. The spine's rows take
    their date's value in the same window; no task has to hold them all. ``z_raw`` is the
    score before rounding.
    """
    lo = first - _dt.timedelta(days=days)
    daily = daily.where(F.col("date").between(F.lit(lo), F.lit(last))).select(
        "customer_id", "metric", "date", F.col("value").cast(QTY).alias("value"))
    pairs = daily.select("customer_id", "metric").distinct()
    spine = pairs.select("customer_id", "metric", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"),
                         F.lit(None).cast(QTY).alias("value"))
    merged = daily.withColumn("_scored", F.lit(False)).unionByName(spine.withColumn("_scored", F.lit(True)))
    dn = F.datediff(F.col("date"), F.lit(_dt.date(1970, 1, 1)))
    by_day = Window.partitionBy("customer_id", "metric").orderBy(dn)
    w = by_day.rangeBetween(-days, -1)
    s = merged.select("customer_id", "metric", "date", "_scored", F.max("value").over(by_day.rangeBetween(0, 0)).alias("value"), *[c.over(w).alias(a) for c, a in
                             zip(_stats(F.col("value")), ["_n", "_avg", "_sd", "_mn", "_mx"])])
    s = s.where(F.col("_scored") & (F.col("_n") > 0))
    s = s.select("*", *_baseline_cols(F.col("_n"), F.col("_avg"), F.col("_sd"), F.col("_mn"), F.col("_mx")))
    current = F.coalesce(F.col("value"), F.lit(0).cast(QTY))
    z, severity = grade(current, F.col("baseline_mean"), F.col("baseline_stddev"), F.col("sample_count"),
                        F.col("_lo").cast(QTY), threshold)
    return s.select(
        "customer_id", "metric", "date", current.cast("double").alias("current_value"),
        half_up(F.col("baseline_mean"), 2).alias("baseline_mean"),
        half_up(F.col("baseline_stddev"), 2).alias("baseline_stddev"), "sample_count",
        half_up(z, 2).alias("z_score"), severity.alias("severity"), z.alias("z_raw"))


def anomaly_sweep(events: DataFrame, catalog: MetricCatalog, first: _dt.date, last: _dt.date,
                  days: int = 30, threshold: float = 3.0) -> DataFrame:
    """The critical (anomalous) days of every customer and metric in a date range."""
    scored = scored_days(events, catalog, first, last, days, threshold)
    return scored.where(F.col("severity") == "critical").select(*SWEEP_COLUMNS)
