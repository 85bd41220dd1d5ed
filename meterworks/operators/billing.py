"""Billing runs: dry-run payment operations, run summaries, the billing ledger,
and pre-/post-billing checks of periods and late usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.numbers import decimal_text, grouped_quantity_text
from meterworks.functions.times import collect_span, epoch_ms, iso_text
from meterworks.operators.pricing import PERIOD
from meterworks.operators.usage import events_between

DEFAULT_SOURCE = "metering"
ACTION_CREATE = "stripe.invoices.create"
ACTION_ITEM = "stripe.invoiceItems.create"
ACTION_FINALIZE = "stripe.invoices.finalizeInvoice"
ACTION_SEND = "stripe.invoices.sendInvoice"
OPS_COLUMNS = [*PERIOD, "invoice_id", "step", "action", "payload"]


def _cents(money) -> "F.Column":
    return (money * 100).cast("bigint")


def payment_operations(invoices: DataFrame, lines: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Ordered dry-run payment steps per invoice: create, one item per line, finalize, send.

    Built as a union of three row sets (headers, lines, trailers) rather than by
    nesting lines into invoices, so no invoice is ever held in one row.
    """
    inv = invoices.select(*PERIOD, "invoice_id", "line_count", "currency")
    meta_id = f"{source}_invoice_id"
    create_payload = F.to_json(F.struct(
        F.concat(F.lit("cus_"), F.col("customer_id")).alias("customer"),
        F.lit("send_invoice").alias("collection_method"),
        F.lit(30).alias("days_until_due"),
        F.lit(False).alias("auto_advance"),
        F.concat(F.lit(f"{source} usage invoice for "), F.date_format("period_start", "yyyy-MM-dd"),
                 F.lit(" to "), F.date_format("period_end", "yyyy-MM-dd")).alias("description"),
        F.struct(F.col("invoice_id").alias(meta_id),
                 iso_text(F.col("period_start")).alias("billing_period_start"),
                 iso_text(F.col("period_end")).alias("billing_period_end"),
                 F.lit(source).alias("source")).alias("metadata")))
    create = inv.select(*PERIOD, "invoice_id", F.lit(1).alias("step"), F.lit(ACTION_CREATE).alias("action"),
                        create_payload.alias("payload"))

    closing = F.to_json(F.struct(F.concat(F.lit("in_"), F.col("invoice_id")).alias("invoice_id")))
    finalize = inv.select(*PERIOD, "invoice_id", (F.col("line_count") + 2).alias("step"),
                          F.lit(ACTION_FINALIZE).alias("action"), closing.alias("payload"))
    send = inv.select(*PERIOD, "invoice_id", (F.col("line_count") + 3).alias("step"),
                      F.lit(ACTION_SEND).alias("action"), closing.alias("payload"))

    li = lines.join(inv.select(*PERIOD, "invoice_id", "currency"), PERIOD)
    has_tiers = F.size("tier_breakdown") > 0
    description = F.concat(
        F.col("metric_name"), F.lit(": "), grouped_quantity_text(F.col("quantity")), F.lit(" "), F.col("unit"),
        F.when(has_tiers, F.lit(" (Tiered pricing)")).otherwise(
            F.concat(F.lit(" @ "), F.col("unit_price_display"), F.lit("/"), F.col("unit"))))
    item_payload = F.to_json(F.struct(
        F.concat(F.lit("cus_"), F.col("customer_id")).alias("customer"),
        F.concat(F.lit("in_"), F.col("invoice_id")).alias("invoice"),
        _cents(F.col("subtotal")).alias("amount"),
        F.lower("currency").alias("currency"),
        description.alias("description"),
        F.struct(F.col("metric_code").alias("metric_code"), decimal_text(F.col("quantity")).alias("quantity"),
                 F.col("invoice_id").alias(meta_id)).alias("metadata")))
    items = li.select(*PERIOD, "invoice_id", (F.col("line_no") + 1).alias("step"),
                      F.lit(ACTION_ITEM).alias("action"), item_payload.alias("payload"))
    return create.unionByName(items).unionByName(finalize).unionByName(send)


def idempotency_key(source: str = DEFAULT_SOURCE):
    return F.concat_ws("_", F.lit(source), F.col("invoice_id"), F.col("customer_id"),
                       epoch_ms(F.col("period_start")).cast("string"), epoch_ms(F.col("period_end")).cast("string"))


def billing_run(invoices: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Run summary per invoice: total cents, lowercase currency, counts, idempotency key."""
    return invoices.select(
        *PERIOD, "invoice_id", _cents(F.col("subtotal")).alias("total_amount_cents"),
        F.lower("currency").alias("currency"), F.col("line_count").alias("line_items"),
        (F.col("line_count") + 3).alias("operation_count"),
        idempotency_key(source).alias("idempotency_key"), F.lit("dry_run").alias("mode"))


def unbilled(run: DataFrame, ledger: DataFrame) -> DataFrame:
    """Run rows whose idempotency key the ledger has not recorded (exact match)."""
    keys = ledger.select("idempotency_key").distinct()
    return run.join(keys, "idempotency_key", "left_anti").select(*run.columns)


def ledger_rows(run: DataFrame, billed_at) -> DataFrame:
    return run.select("idempotency_key", "invoice_id", "customer_id", "period_start", "period_end",
                      F.lit(billed_at).cast("timestamp").alias("billed_at"), F.lit("dry_run").alias("mode"))


def ledger_differences(billed: DataFrame, run: DataFrame) -> DataFrame:
    """Billed periods whose latest record differs from a fresh ``run`` in invoice id or total."""
    recorded = billed.groupBy(*PERIOD).agg(F.max_by(
        F.struct("billed_at", "invoice_id", "total_amount_cents"), F.struct("billed_at", "invoice_id")).alias("r"))
    fresh = run.select(*[F.col(c).alias(f"_{c}") for c in PERIOD], "invoice_id", "total_amount_cents")
    same_period = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PERIOD]
    return (recorded.join(fresh, same_period)
            .where(~F.col("r.invoice_id").eqNullSafe(F.col("invoice_id"))
                   | ~F.col("r.total_amount_cents").eqNullSafe(F.col("total_amount_cents")))
            .select(*PERIOD, F.col("r.billed_at").alias("billed_at"), F.col("r.invoice_id").alias("recorded_invoice_id"),
                    "invoice_id", F.col("r.total_amount_cents").alias("recorded_amount_cents"), "total_amount_cents",
                    (F.col("total_amount_cents") - F.col("r.total_amount_cents")).alias("difference_cents")))


def check_billing_periods(periods: DataFrame, events: DataFrame) -> DataFrame:
    """Per distinct period: copies, inverted bounds, overlapping periods, has events.

    Overlaps are counted with a sweep rather than a self-join: for a valid period
    i, the same customer's valid periods j overlapping it are those with
    ``start_j <= end_i`` minus those with ``end_j < start_i``, less itself.
    Each count is a running count over one time-ordered pass per customer.
    """
    d = periods.groupBy(*PERIOD).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    valid = d.where(F.col("period_end") >= F.col("period_start"))
    # Running count of starts, probed at each period's end (starts at the same instant count).
    starts = valid.select("customer_id", F.col("period_start").alias("t"), F.lit(0).alias("k"),
                          F.lit(None).cast("timestamp").alias("qs"), F.lit(None).cast("timestamp").alias("qe"))
    probe_end = valid.select("customer_id", F.col("period_end").alias("t"), F.lit(1).alias("k"),
                             F.col("period_start").alias("qs"), F.col("period_end").alias("qe"))
    w = Window.partitionBy("customer_id").orderBy("t", "k").rowsBetween(Window.unboundedPreceding, 0)
    a = (starts.unionByName(probe_end)
         .select("*", F.sum(F.when(F.col("k") == 0, 1).otherwise(0)).over(w).alias("n"))
         .where(F.col("k") == 1).select("customer_id", F.col("qs").alias("period_start"),
                                        F.col("qe").alias("period_end"), F.col("n").alias("starts_upto_end")))
    # Running count of ends strictly before each period's start.
    ends = valid.select("customer_id", F.col("period_end").alias("t"), F.lit(1).alias("k"),
                        F.lit(None).cast("timestamp").alias("qs"), F.lit(None).cast("timestamp").alias("qe"))
    probe_start = valid.select("customer_id", F.col("period_start").alias("t"), F.lit(0).alias("k"),
                               F.col("period_start").alias("qs"), F.col("period_end").alias("qe"))
    b = (ends.unionByName(probe_start)
         .select("*", F.sum(F.when(F.col("k") == 1, 1).otherwise(0)).over(w).alias("n"))
         .where(F.col("k") == 0).select("customer_id", F.col("qs").alias("period_start"),
                                        F.col("qe").alias("period_end"), F.col("n").alias("ends_before_start")))
    overlaps = a.join(b, PERIOD).select(
        *PERIOD, (F.col("starts_upto_end") - F.col("ends_before_start") - 1).cast("int").alias("overlaps"))
    customers = events.select(F.col("customer_id").alias("_c")).distinct()
    return (d.join(overlaps, PERIOD, "left")
            .join(customers, d["customer_id"] == customers["_c"], "left")
            .select(*PERIOD, "copies", (F.col("period_end") < F.col("period_start")).alias("inverted"),
                    F.coalesce(F.col("overlaps"), F.lit(0)).alias("overlaps"),
                    F.col("_c").isNotNull().alias("has_events")))


def late_usage_after_billing(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Billed periods that received events ingested after they were billed."""
    billed = ledger.groupBy("idempotency_key").agg(
        F.min("customer_id").alias("_lc"), F.min("period_start").alias("period_start"),
        F.min("period_end").alias("period_end"), F.min("billed_at").alias("billed_at"))
    # The ledger's overall span reaches the Parquet scan; the per-period range stays a join condition.
    lo, hi = collect_span(billed, F.col("period_start"), F.col("period_end"))
    if lo is not None:
        events = events_between(events, lo, hi)
    ev = events.select("customer_id", "timestamp", "ingested_at")
    joined = ev.join(billed,
                     (ev["customer_id"] == F.col("_lc"))
                     & (ev["timestamp"] >= F.col("period_start")) & (ev["timestamp"] <= F.col("period_end"))
                     & (ev["ingested_at"] > F.col("billed_at")))
    return (joined.groupBy("idempotency_key", F.col("_lc").alias("customer_id"), "period_start", "period_end",
                           "billed_at")
            .agg(F.count(F.lit(1)).alias("late_events"), F.max("ingested_at").alias("last_ingested_at")))
