"""Streaming usage: hourly metric values with 30-day lateness, and month-to-date charges."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.functions.numbers import QTY
from meterworks.functions.times import collect_span
from meterworks.operators import pricing as P
from meterworks.operators.catalog import MetricCatalog, PricingCatalog
from meterworks.operators.usage import metered
from meterworks.sources.tables import read_if_exists
from meterworks.streaming import latest_per_key, upsert_log

#: Events up to 30 days late (plus the 5 minutes of allowed clock lead) still count.
LATENESS = _dt.timedelta(days=30, minutes=5)
HOURLY_KEYS = ["customer_id", "metric", "hour_start"]
CHARGE_KEYS = ["customer_id", "month", "metric_code"]


def hourly_usage_stream(events: DataFrame, catalog: MetricCatalog, workspace: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep hourly values per customer and metric current while late rows arrive.

    A row is dropped if its timestamp is more than :data:`LATENESS` before the greatest one
    among earlier micro-batches. Each micro-batch writes its own hourly sums and maxima to
    ``parts``, by date, and the new values of the hours that it changed to ``values`` (see
    :func:`hourly_values`). It opens only the dates it has rows for, and a micro-batch that
    is run again replaces its output.
    """
    def one(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        progress = read_if_exists(spark, f"{workspace}/progress")
        newest = None if progress is None else collect_span(
            progress.where(F.col("batch_id") < batch_id), F.col("newest"), F.col("newest"))[1]
        upsert_log(df.agg(F.max("timestamp").alias("newest")), batch_id, f"{workspace}/progress")
        in_time = df.where(F.col("timestamp").isNotNull() if newest is None else F.col("timestamp") >= newest - LATENESS)
        hour = F.date_trunc("hour", "timestamp").alias("hour_start")
        part = (metered(in_time, catalog).groupBy("customer_id", "metric", "aggregation", hour)
                .agg(F.sum("quantity").alias("_s"), F.max("quantity").alias("_m"))
                .withColumn("date", F.to_date("hour_start")))
        upsert_log(part, batch_id, f"{workspace}/parts", "date")
        parts = read_if_exists(spark, f"{workspace}/parts")
        if parts is None:
            return
        dates = [r.date for r in parts.where(F.col("batch_id") == batch_id).select("date").distinct().collect()]
        totals = (parts.where(F.col("date").isin(dates) & (F.col("batch_id") <= batch_id))
                  .groupBy("customer_id", "metric", "aggregation", "hour_start")
                  .agg(F.sum("_s").alias("_s"), F.max("_m").alias("_m"), F.max("batch_id").alias("_last")))
        value = F.when(F.col("aggregation") == "MAX", F.col("_m")).otherwise(F.col("_s")).cast(QTY)
        upsert_log(totals.where(F.col("_last") == batch_id).select(*HOURLY_KEYS, value.alias("value")), batch_id,
                   f"{workspace}/values")

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(one)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def hourly_values(spark, workspace: str) -> DataFrame:
    """The current value of every customer, metric and hour."""
    return latest_per_key(spark, f"{workspace}/values", HOURLY_KEYS, [*HOURLY_KEYS, "value"])


def accrued_charges_stream(events: DataFrame, catalog: MetricCatalog, pricing: PricingCatalog, sink: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep month-to-date quantity and charges per customer, calendar month and priced metric.

    Late rows update their own month (no rows are dropped). State is one
    aggregate per customer, month and metric. Each micro-batch prices only the
    months it changed, with the invoice-line rules, and logs them by batch id.
    """
    priced_codes = [r.metric_code for r in pricing.rules]
    cat = MetricCatalog([m for m in catalog.metrics if m.code in priced_codes])
    rows = metered(events, cat)
    agg = (rows.groupBy("customer_id", F.trunc(F.to_date("timestamp"), "month").alias("month"), "metric",
                        "aggregation")
           .agg(F.sum("quantity").alias("_s"), F.max("quantity").alias("_m")))

    def price(batch: DataFrame, batch_id: int) -> None:
        usage = batch.select(
            "customer_id", F.col("month").cast("timestamp").alias("period_start"),
            F.col("month").cast("timestamp").alias("period_end"), "metric",
            F.when(F.col("aggregation") == "MAX", F.col("_m")).otherwise(F.col("_s")).cast(QTY).alias("value"),
            F.lit(0).alias("ordinal"), F.lit("").alias("unit"))
        priced = P.attach_pricing(usage, pricing)
        lines = P.invoice_lines(priced.withColumn("metric_name", F.col("metric"))).select(
            "customer_id", F.col("metric_code").alias("metric"), "period_start",
            (F.col("subtotal") * 100).cast("bigint").alias("subtotal_cents"))
        # Every changed key is logged, zero quantities included, so a month whose
        # quantity returns to 0 is not left at an earlier non-zero value.
        out = priced.join(lines, ["customer_id", "metric", "period_start"], "left").select(
            "customer_id", F.to_date("period_start").alias("month"), F.col("metric").alias("metric_code"),
            "quantity", F.coalesce(F.col("subtotal_cents"), F.lit(0).cast("bigint")).alias("subtotal_cents"))
        upsert_log(out, batch_id, sink)

    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(price))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def final_charges(spark, sink: str) -> DataFrame:
    """Latest charges per key, without months whose quantity is 0."""
    latest = latest_per_key(spark, sink, CHARGE_KEYS, CHARGE_KEYS + ["quantity", "subtotal_cents"])
    return latest.where(F.col("quantity") != 0)
