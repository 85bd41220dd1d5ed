"""Customer reports built from daily usage and pattern checks: usage history with
anomaly flags, hourly actual-vs-expected patterns, summaries, alert grades,
dashboard documents and merged volume/pattern alerts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.numbers import QTY, half_up
from meterworks.operators.patterns import SIMILARITY_THRESHOLD


def usage_history(daily: DataFrame, checks: DataFrame) -> DataFrame:
    """Daily totals with the pattern check of each date: anomalous when fraud or the
    rounded similarity is below the threshold."""
    c = checks.select("customer_id", "metric", "date", "is_fraud", "similarity", "fraud_type")
    j = daily.join(c, ["customer_id", "metric", "date"], "left")
    flag = F.coalesce(F.col("is_fraud") | (F.col("similarity") < SIMILARITY_THRESHOLD), F.lit(False))
    return j.select("customer_id", "metric", "date", F.col("value").cast(QTY).alias("total"),
                    flag.alias("is_anomaly"), "fraud_type").withColumnRenamed("fraud_type", "anomaly_type")


def pattern_comparison(today_check: DataFrame) -> DataFrame:
    """Per customer and hour: today's actual usage and the baseline's expected usage."""
    actual = F.transform("current_vector", lambda x: x * F.col("_total"))
    expected = F.transform("baseline_vector", lambda x: x * F.col("baseline_volume"))
    staged = today_check.select("customer_id", "metric", F.col("total_count").alias("_total"),
                                "current_vector", "baseline_vector", "baseline_volume")
    return staged.select("customer_id", "metric", F.posexplode(F.arrays_zip(
        actual.alias("actual"), expected.alias("expected"))).alias("hour", "z")).select(
        "customer_id", "metric", F.col("hour").cast("int"), F.col("z.actual").alias("actual"),
        F.col("z.expected").alias("expected"))


def alert_grade(check: DataFrame) -> DataFrame:
    """no_data when the rounded change is -100, then fraud, then pattern_warning, else all_clear."""
    alert = (F.when(F.col("volume_change_percent") == -100.0, F.lit("no_data"))
             .when(F.col("is_fraud"), F.lit("fraud"))
             .when(F.col("similarity") < SIMILARITY_THRESHOLD, F.lit("pattern_warning"))
             .otherwise(F.lit("all_clear")))
    return check.select("customer_id", "metric", "date", alert.alias("alert"), "similarity",
                        "volume_change_percent")


def usage_summary(history: DataFrame, today_check: DataFrame, customers: DataFrame, metric: str) -> DataFrame:
    per = history.groupBy("customer_id").agg(F.sum("total").alias("_t"),
                                             F.count_if(F.col("is_anomaly")).alias("_a"))
    today = today_check.select("customer_id", F.col("similarity").alias("_s"))
    return (customers.select("customer_id").join(per, "customer_id", "left").join(today, "customer_id", "left")
            .select("customer_id", F.lit(metric).alias("metric"),
                    F.coalesce(F.col("_t"), F.lit(0)).cast(QTY).alias("total_usage"),
                    F.coalesce(F.col("_a"), F.lit(0)).cast("int").alias("anomaly_days"),
                    half_up(F.col("_s") * 100.0, 1).alias("similarity_percent")))


def customer_dashboard(history: DataFrame, today_check: DataFrame, summary: DataFrame,
                       alerts: DataFrame) -> DataFrame:
    """One nested document per customer; the only per-customer collection is the
    report window's daily history (at most the window's length)."""
    hist = history.groupBy("customer_id", "metric").agg(F.sort_array(F.collect_list(F.struct(
        "date", "total", "is_anomaly", "anomaly_type"))).alias("history"))
    today = today_check.select(
        "customer_id", "metric",
        F.transform("current_vector", lambda x: x * F.col("total_count")).alias("current_pattern"),
        F.transform("baseline_vector", lambda x: x * F.col("baseline_volume")).alias("baseline_pattern"),
        "similarity", "volume_change_percent", "is_fraud")
    empty = F.array().cast("array<struct<date:date,total:decimal(24,6),is_anomaly:boolean,anomaly_type:string>>")
    return (today.join(hist, ["customer_id", "metric"], "left")
            .join(alerts.select("customer_id", "metric", "alert"), ["customer_id", "metric"], "left")
            .join(summary.select("customer_id", "metric", "total_usage", "anomaly_days"),
                  ["customer_id", "metric"], "left")
            .select("customer_id", "metric", F.coalesce(F.col("history"), empty).alias("history"),
                    "current_pattern", "baseline_pattern", "similarity", "volume_change_percent", "is_fraud",
                    "alert", "total_usage", "anomaly_days"))


def combined_alerts(volume: DataFrame, checks: DataFrame) -> DataFrame:
    """One alert per customer, metric and day with a volume anomaly, a pattern
    deviation (live baseline, unrounded similarity below the threshold), or both."""
    keys = ["customer_id", "metric", "date"]
    v = volume.select(*keys, "z_score", F.col("severity").alias("_vs"), F.lit(True).alias("_vol"))
    c = checks.where("has_baseline").select(*keys, (F.col("similarity_raw") < SIMILARITY_THRESHOLD).alias("_pat"),
                                            "similarity", "volume_change_percent")
    vol, pat = F.coalesce("_vol", F.lit(False)), F.coalesce("_pat", F.lit(False))
    kind = F.when(vol & pat, F.lit("both")).when(vol, F.lit("volume")).otherwise(F.lit("pattern"))
    severity = F.when(vol & pat, F.lit("critical")).when(vol, F.col("_vs")).otherwise(F.lit("warning"))
    return v.join(c, keys, "full_outer").where(vol | pat).select(
        *keys, kind.alias("alert_type"), severity.alias("severity"), "z_score", "similarity", "volume_change_percent")


def threshold_counts(scores: DataFrame, signal: str, thresholds: Sequence[float],
                     flags: Callable[[Column, Column], Column]) -> DataFrame:
    """How many of the scored days ``(customer_id, score)``, and of how many customers, each
    threshold flags: one row per threshold, also without any days.

    Scores are compared at nine decimals. Days are counted per customer first, so distinct
    customers need no shuffle of their own.
    """
    score = F.round("score", 9)
    per = scores.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("days"),
        *[F.count_if(flags(score, F.lit(float(t)))).alias(f"n{i}") for i, t in enumerate(thresholds)])
    found = [F.struct(F.lit(t).cast("decimal(4,2)").alias("threshold"), F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias("days"),
                      F.count_if(F.col(f"n{i}") > 0).alias("customers")) for i, t in enumerate(thresholds)]
    total = per.agg(F.coalesce(F.sum("days"), F.lit(0)).alias("checked_days"), F.array(*found).alias("found"))
    return total.select("checked_days", F.explode("found").alias("f")).select(
        F.lit(signal).alias("signal"), "f.threshold", "checked_days", F.col("f.days").alias("flagged_days"),
        F.col("f.customers").alias("flagged_customers"))
