"""Billing jobs: pricing usage, invoices, dry-run payment operations and the ledger."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.numbers import MONEY
from meterworks.operators import billing as B
from meterworks.operators import ingest as I
from meterworks.operators import pricing as P
from meterworks.operators import usage as U
from meterworks.operators.catalog import MetricCatalog, PricingCatalog, PricingRule, Tier
from meterworks.plans import defaults as D
from meterworks.plans import detection
from meterworks.plans.hours import hourly_values
from meterworks.session import cut_lineage, scratch_dir
from meterworks.sources.tables import Tables, read_if_exists


class _Billing:
    """The shared plan: periods -> usage -> priced rows -> lines -> invoices.

    With ``hours``, a workspace, usage comes from the hourly usage table that is kept there."""

    def __init__(self, spark: SparkSession, folder: str, generated_at=None, hours: str | None = None):
        self.t = Tables(spark, folder)
        self.catalog = MetricCatalog.from_frame(self.t.metric_catalog)
        self.pricing = PricingCatalog.from_frame(self.t.pricing_rules)
        self.generated_at = generated_at
        self.periods = self.t.billing_periods
        self.hours = hours

    def usage(self) -> DataFrame:
        events = self.t.usage_events
        if self.hours is None:
            return U.usage_for_periods(events, self.periods, self.catalog)
        return U.usage_from_hours(hourly_values(events, self.catalog, self.hours), events, self.periods, self.catalog)

    def priced(self) -> DataFrame:
        return P.attach_pricing(self.usage(), self.pricing)

    def lines(self) -> DataFrame:
        return P.invoice_lines(P.with_metric_names(self.priced(), self.catalog))

    def invoices(self, lines: DataFrame | None = None) -> DataFrame:
        return P.invoices(self.periods, self.lines() if lines is None else lines, self.pricing.currency,
                          self.generated_at)


def attach_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer period's metric usage with its pricing rule; unpriced metrics dropped."""
    return _Billing(spark, folder).priced().drop("ordinal", "unit")


def price_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Flat-rate lines: quantity times unit price, rounded to cents."""
    return P.price_flat(_Billing(spark, folder).priced()).drop("ordinal", "unit")


def price_tiered(spark: SparkSession, folder: str) -> DataFrame:
    """Graduated pricing: each tiered quantity split across its tiers."""
    return P.price_tiered(_Billing(spark, folder).priced())


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One line per priced metric with non-zero usage per period, in catalog order."""
    return _Billing(spark, folder).lines()


def invoices(spark: SparkSession, folder: str, generated_at=None) -> DataFrame:
    """One draft invoice per distinct billing period."""
    return _Billing(spark, folder, generated_at).invoices()


def invoice_documents(spark: SparkSession, folder: str, generated_at=None) -> DataFrame:
    """One nested document per invoice, with its lines and their tiers, for export."""
    b = _Billing(spark, folder, generated_at)
    lines = b.lines()
    return P.invoice_documents(b.invoices(lines), lines)


def daily_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Each invoice line spread over the dates whose usage caused it."""
    b = _Billing(spark, folder)
    return P.daily_charges(U.usage_to_date(b.t.usage_events, b.periods, b.catalog), b.pricing)


def uncharged_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Stored usage that no invoice charges for, and why."""
    b = _Billing(spark, folder)
    return U.uncharged_usage(b.t.usage_events, b.periods, b.catalog, b.t.pricing_rules)


def invoice_review(spark: SparkSession, folder: str, source: str = B.DEFAULT_SOURCE, **alerts) -> DataFrame:
    """Unbilled invoices that charge for dates with alerts, and what those dates cost.

    ``alerts`` are parameters of :func:`~meterworks.plans.detection.combined_alerts`. Only
    the periods with alerts are billed."""
    b = _Billing(spark, folder)
    found = detection.combined_alerts(spark, folder, **alerts).groupBy("customer_id", "date").agg(
        F.max(F.col("alert_type").isin("pattern", "both").cast("int")).alias("pattern"))
    found = cut_lineage(found)
    due = _unbilled_periods(b.periods.select(*P.PERIOD).distinct(), b.t.invoice_ledger, source)
    in_period = F.col("date").between(F.to_date("period_start"), F.to_date("period_end")) & (F.col("period_start") <= F.col("period_end"))
    days = cut_lineage(due.join(found.withColumnRenamed("customer_id", "_c"), (F.col("customer_id") == F.col("_c")) & in_period).drop("_c"))
    b.periods = days.select(*P.PERIOD).distinct()
    charges = cut_lineage(P.daily_charges(U.usage_to_date(b.t.usage_events, b.periods, b.catalog), b.pricing))
    daily = charges.groupBy(*P.PERIOD, "date").agg(F.sum("charge").alias("charge"))
    flagged = days.join(daily, [*P.PERIOD, "date"], "left").groupBy(*P.PERIOD).agg(
        F.count(F.lit(1)).cast("int").alias("alert_days"), F.sum("pattern").cast("int").alias("pattern_days"),
        (F.coalesce(F.sum("charge"), F.lit(0)) * 100).cast("bigint").alias("flagged_cents"))
    totals = daily.groupBy(*P.PERIOD).agg((F.sum("charge") * 100).cast("bigint").alias("total"))
    return flagged.join(totals, P.PERIOD, "left").select(
        *P.PERIOD, P.invoice_id(*map(F.col, P.PERIOD)).alias("invoice_id"), "alert_days", "pattern_days", "flagged_cents",
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total_amount_cents"))


def payment_operations(spark: SparkSession, folder: str, source: str = B.DEFAULT_SOURCE) -> DataFrame:
    """Ordered dry-run payment steps for every invoice."""
    b = _Billing(spark, folder)
    lines = b.lines()
    return B.payment_operations(b.invoices(lines), lines, source)


def billing_run(spark: SparkSession, folder: str, source: str = B.DEFAULT_SOURCE, hours: str | None = None) -> DataFrame:
    """Dry-run billing summary for every customer period. ``hours`` names the workspace of an
    hourly usage table to bill from (see :mod:`meterworks.plans.hours`)."""
    return B.billing_run(_Billing(spark, folder, hours=hours).invoices(), source)


def _unbilled_periods(periods: DataFrame, ledger: DataFrame, source: str) -> DataFrame:
    """The periods that the ledger has not recorded; their key needs no usage."""
    named = periods.withColumn("invoice_id", P.invoice_id(*[F.col(c) for c in P.PERIOD]))
    return B.unbilled(named.withColumn("idempotency_key", B.idempotency_key(source)), ledger).select(*periods.columns)


def unbilled_invoices(spark: SparkSession, folder: str, source: str = B.DEFAULT_SOURCE) -> DataFrame:
    """Billing-run rows for periods the ledger has not recorded."""
    b = _Billing(spark, folder)
    b.periods = _unbilled_periods(b.periods, b.t.invoice_ledger, source)
    return B.billing_run(b.invoices(), source)


def billing_cycle(spark: SparkSession, folder: str, run_at=D.BILLING_RUN_AT, workspace: str | None = None,
                  source: str = B.DEFAULT_SOURCE, hours: str | None = None) -> DataFrame:
    """Monthly billing job: bill every ended, unbilled period and record it.

    Writes under ``workspace``: ``invoices/``, ``invoice_lines/``,
    ``payment_operations/`` and ``run_summary/`` partitioned by ``run_at``
    and at last
    appends the billed periods to ``ledger/``. The ledger read is the given
    ledger table plus every earlier append, so a later run bills none of these
    periods again. A retry with the same ``run_at`` writes nothing if that run was
    recorded, and replaces its unfinished output if it was not. Periods that are
    not due are left out before any event is read. The returned rows are read back
    from the written summary. ``hours`` is as for :func:`billing_run`.
    """
    from meterworks.functions.times import to_datetime
    run_at = to_datetime(run_at)
    workspace = workspace or scratch_dir(spark, "billing")
    tag = run_at.strftime("%Y%m%dT%H%M%S")
    run_dir = f"{workspace}/runs/run_at={tag}"
    b = _Billing(spark, folder, generated_at=run_at, hours=hours)
    ledger = b.t.invoice_ledger
    ledger_dir = f"{workspace}/ledger"
    appended = read_if_exists(spark, ledger_dir)
    if appended is not None:
        if read_if_exists(spark, f"{ledger_dir}/run_at={tag}") is not None:
            return spark.read.parquet(f"{run_dir}/run_summary")
        ledger = ledger.unionByName(appended.select(*ledger.columns))
    ended = b.periods.where(F.col("period_end") < F.lit(run_at))
    b.periods = cut_lineage(_unbilled_periods(ended, ledger, source))
    lines = cut_lineage(b.lines())
    inv = b.invoices(lines)
    due = B.billing_run(inv, source)
    # Materialise the due set first: once the ledger grows, recomputing it would bill nothing.
    due.write.mode("overwrite").parquet(f"{run_dir}/run_summary")
    due_rows = spark.read.schema(due.schema).parquet(f"{run_dir}/run_summary")
    inv.write.mode("overwrite").parquet(f"{run_dir}/invoices")
    lines.write.mode("overwrite").parquet(f"{run_dir}/invoice_lines")
    (B.payment_operations(inv, lines, source)
     .write.mode("overwrite").parquet(f"{run_dir}/payment_operations"))
    B.ledger_rows(due_rows, run_at).write.mode("overwrite").parquet(f"{ledger_dir}/run_at={tag}")
    return due_rows


def check_billing_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-billing checks of every distinct period: copies, inversion, overlaps, events."""
    t = Tables(spark, folder)
    return B.check_billing_periods(t.billing_periods, t.usage_events)


def late_usage_after_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Billed periods that received events after they were billed."""
    t = Tables(spark, folder)
    return B.late_usage_after_billing(t.invoice_ledger, t.usage_events)


def ledger_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Billed periods whose recorded invoice id or total a fresh billing run does not repeat."""
    b = _Billing(spark, folder)
    b.periods = b.t.billed_invoices.select(*P.PERIOD).distinct()
    return B.ledger_differences(b.t.billed_invoices, B.billing_run(b.invoices()))


#: An example of a new price list: metric, model, currency, unit price, tiers (up to, unit price).
PROPOSED_PRICES = PricingCatalog([
    PricingRule("api_calls", "tiered", "USD", None, (
        Tier(Decimal(1000), Decimal(0)), Tier(Decimal(10000), Decimal("0.001")), Tier(None, Decimal("0.0005")))),
    PricingRule("bandwidth", "flat", "USD", Decimal("0.00001"), None),
    PricingRule("storage_peak", "flat", "USD", Decimal("0.10"), None),
    PricingRule("compute_time", "flat", "USD", Decimal("0.00001"), None),
])


def price_change_impact(spark: SparkSession, folder: str, proposed: PricingCatalog = PROPOSED_PRICES) -> DataFrame:
    """What each customer period costs now and under a proposed price list.

    Usage is computed once and priced by both lists."""
    b = _Billing(spark, folder)
    usage = cut_lineage(b.usage())

    def subtotals(prices: PricingCatalog, name: str) -> DataFrame:
        lines = P.invoice_lines(P.with_metric_names(P.attach_pricing(usage, prices), b.catalog))
        return lines.groupBy(*P.PERIOD).agg(F.sum("subtotal").alias(name))

    def cost(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast(MONEY)

    both = (b.periods.select(*P.PERIOD).distinct()
            .join(subtotals(b.pricing, "_now"), P.PERIOD, "left").join(subtotals(proposed, "_new"), P.PERIOD, "left"))
    return both.select(*P.PERIOD, cost("_now").alias("current_subtotal"), cost("_new").alias("proposed_subtotal"),
                       (cost("_new") - cost("_now")).cast(MONEY).alias("change"))


def double_billing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Customer periods charged for events that were stored more than once, and the overcharge.

    A stored row is a copy if a row with its transaction id was kept less than 30 days
    before. Only periods with copies are billed again, with and without them, and only the
    rows of repeated ids are written down in between.
    """
    b = _Billing(spark, folder)
    events = b.t.usage_events
    repeated = cut_lineage(I.repeated_events(events))
    once = events.join(repeated.select("transaction_id").distinct(), "transaction_id", "left_anti").select(*events.columns)
    correct = once.unionByName(repeated.where(~F.col("is_copy")).select(*events.columns))
    copies = repeated.where("is_copy").select(F.col("customer_id").alias("_c"), "timestamp")
    hit = copies.join(b.periods.select(*P.PERIOD).distinct(),
                      (F.col("_c") == F.col("customer_id")) & F.col("timestamp").between(F.col("period_start"), F.col("period_end")))
    counts = cut_lineage(hit.groupBy(*P.PERIOD).agg(F.count(F.lit(1)).alias("duplicate_events")))
    b.periods = counts.select(*P.PERIOD)

    def cents(rows: DataFrame, name: str) -> DataFrame:
        usage = U.usage_for_periods(rows, b.periods, b.catalog)
        lines = P.invoice_lines(P.with_metric_names(P.attach_pricing(usage, b.pricing), b.catalog))
        return B.billing_run(b.invoices(lines)).select(*P.PERIOD, F.col("total_amount_cents").alias(name))

    return (counts.join(cents(events, "billed_cents"), P.PERIOD)
            .join(cents(correct, "correct_cents"), P.PERIOD)
            .select("*", (F.col("billed_cents") - F.col("correct_cents")).alias("overcharge_cents")))
