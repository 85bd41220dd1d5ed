"""Pricing: flat and graduated (tiered) prices, invoice lines and invoices.

Money is exact decimal arithmetic, rounded half away from zero. Tier splitting
runs per usage row with array functions over the rule's tier list, so pricing
adds no shuffle: the only exchanges are the per-period groupings.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.numbers import AMOUNT4, MONEY, QTY, decimal_text
from meterworks.functions.times import epoch_ms
from meterworks.operators.catalog import MetricCatalog, PricingCatalog

PERIOD = ["customer_id", "period_start", "period_end"]
_EXACT = "decimal(38,14)"
_BREAKDOWN = "array<struct<tier:string,quantity:decimal(24,6),unit_price:decimal(13,8),amount:decimal(24,4)>>"


def attach_pricing(usage: DataFrame, pricing: PricingCatalog) -> DataFrame:
    """Usage of each customer period joined to its metric's pricing rule.

    Metrics without a rule are dropped. The rules table is a checked, bounded
    catalog and is broadcast. Keeps ``ordinal`` and ``unit`` for line building.
    """
    rules = F.broadcast(pricing.frame(usage.sparkSession))
    keep = [c for c in ("ordinal", "unit") if c in usage.columns]
    return usage.join(rules, usage["metric"] == rules["metric_code"]).select(
        *PERIOD, "metric", F.col("value").cast(QTY).alias("quantity"),
        "model", "currency", "unit_price", "tiers", *keep)


def is_tiered() -> Column:
    """A rule priced by tiers: model 'tiered' with a tier list (otherwise priced flat)."""
    return (F.col("model") == "tiered") & F.col("tiers").isNotNull()


def price_flat(priced: DataFrame) -> DataFrame:
    """Flat lines: quantity times unit price (null price is 0), rounded to cents."""
    flat = priced.where(~is_tiered())
    exact = F.col("quantity") * F.coalesce(F.col("unit_price"), F.lit(0).cast("decimal(13,8)"))
    return flat.select(*PERIOD, "metric", "quantity", "unit_price",
                       F.round(exact, 2).cast(MONEY).alias("subtotal"),
                       *[c for c in ("ordinal", "unit") if c in priced.columns])


def _tier_split(quantity: Column, tiers: Column) -> Column:
    """The tiers a quantity reaches, each with its label, share and amounts.

    Tier i's lower bound is tier i-1's ``up_to`` (0 for the first); a tier is
    reached when quantity > lower; quantity above a bounded last tier is free.
    """
    zero = F.lit(0).cast(QTY)

    def bounds(t, i):
        lower = F.when(i == 0, zero).otherwise(F.element_at(tiers, i)["up_to"]).cast(QTY)
        return F.struct((i + 1).alias("tier"), lower.alias("lower"), t["up_to"].alias("up_to"),
                        t["unit_price"].alias("unit_price"))

    def share(t):
        top = F.when(t["up_to"].isNull(), quantity).otherwise(F.least(quantity, t["up_to"]))
        tq = (top - t["lower"]).cast(QTY)
        raw = (tq * F.coalesce(t["unit_price"], F.lit(0).cast("decimal(13,8)"))).cast(_EXACT)
        label = F.when(t["up_to"].isNull(), F.concat(decimal_text(t["lower"]), F.lit("+"))).otherwise(
            F.concat(decimal_text(t["lower"]), F.lit("-"), decimal_text(t["up_to"])))
        return F.struct(t["tier"].alias("tier"), label.alias("tier_label"), tq.alias("tier_quantity"),
                        t["unit_price"].alias("unit_price"), raw.alias("raw"),
                        F.round(raw, 4).cast(AMOUNT4).alias("amount"))

    reached = F.filter(F.transform(tiers, bounds), lambda t: quantity > t["lower"])
    return F.transform(reached, share)


def _line_total(split: Column) -> Column:
    total = F.aggregate(split, F.lit(0).cast(_EXACT), lambda acc, t: (acc + t["raw"]).cast(_EXACT))
    return F.round(total, 2).cast(MONEY)


def line_subtotal() -> Column:
    """What a quantity costs by its rule, as an invoice line charges it."""
    flat = F.round(F.col("quantity") * F.coalesce(F.col("unit_price"), F.lit(0).cast("decimal(13,8)")), 2).cast(MONEY)
    return F.when(is_tiered(), _line_total(_tier_split(F.col("quantity"), F.col("tiers")))).otherwise(flat)


def daily_charges(to_date: DataFrame, pricing: PricingCatalog) -> DataFrame:
    """What each date adds to its period's invoice line: the price of the usage up to that
    date less that of the date before. The charges of a line add up to its subtotal."""
    rules = pricing.frame(to_date.sparkSession)
    priced = to_date.withColumnRenamed("value", "quantity").join(rules, F.col("metric") == F.col("metric_code"))
    so_far = priced.select(*PERIOD, "metric_code", "date", F.col("quantity").alias("quantity_to_date"), line_subtotal().alias("cost"))
    before = F.lag("cost", 1, 0).over(Window.partitionBy(*PERIOD, "metric_code").orderBy("date"))
    return so_far.select(*PERIOD, "metric_code", "date", "quantity_to_date", (F.col("cost") - before).cast(MONEY).alias("charge"))


def invoice_documents(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Each invoice as one nested document: its header and its lines in order, each with its
    tiers. An invoice has at most one line for each metric of the catalog."""
    parts = ["line_no", "metric_code", "metric_name", "quantity", "unit", "unit_price_display", "subtotal", "tier_breakdown"]
    listed = lines.groupBy(*PERIOD).agg(F.sort_array(F.collect_list(F.struct(*parts))).alias("lines"))
    none = F.array().cast(listed.schema["lines"].dataType)
    return invoices.join(listed, PERIOD, "left").select(
        "invoice_id", *PERIOD, "currency", "status", "generated_at", "subtotal", "line_count", F.coalesce("lines", none).alias("lines"))


def price_tiered(priced: DataFrame) -> DataFrame:
    """One row per reached tier of each tiered line, with the line's total on every row."""
    tiered = priced.where(is_tiered()).select(
        *PERIOD, "metric", _tier_split(F.col("quantity"), F.col("tiers")).alias("_split"))
    tiered = tiered.select("*", _line_total(F.col("_split")).alias("line_subtotal"))
    return tiered.select(*PERIOD, "metric", F.explode("_split").alias("t"), "line_subtotal").select(
        *PERIOD, "metric", F.col("t.tier").alias("tier"), F.col("t.tier_label").alias("tier_label"),
        F.col("t.tier_quantity").alias("tier_quantity"), F.col("t.unit_price").alias("unit_price"),
        F.col("t.amount").alias("amount"), "line_subtotal")


def invoice_lines(priced: DataFrame) -> DataFrame:
    """One line per priced metric with non-zero usage, numbered in catalog order.

    Needs ``ordinal``, ``unit`` and ``metric_name`` (see :func:`with_metric_names`).
    """
    rows = priced.where(F.col("quantity") != 0)
    split = _tier_split(F.col("quantity"), F.col("tiers"))
    tiered = is_tiered()
    breakdown = F.transform(split, lambda t: F.struct(
        t["tier_label"].alias("tier"), t["tier_quantity"].alias("quantity"),
        t["unit_price"].alias("unit_price"), t["amount"].alias("amount")))
    display = F.when(tiered, F.lit("Tiered")).otherwise(
        F.concat(F.lit("$"), F.coalesce(decimal_text(F.col("unit_price")), F.lit("0"))))
    numbered = Window.partitionBy(*PERIOD).orderBy("ordinal", "metric")
    return rows.select(
        *PERIOD, F.row_number().over(numbered).alias("line_no"),
        F.col("metric").alias("metric_code"), "metric_name", "quantity", "unit",
        display.alias("unit_price_display"),
        line_subtotal().alias("subtotal"),
        F.when(tiered, breakdown).otherwise(F.array().cast(_BREAKDOWN)).alias("tier_breakdown"))


def with_metric_names(priced: DataFrame, catalog: MetricCatalog) -> DataFrame:
    names = F.broadcast(catalog.frame(priced.sparkSession).select(
        F.col("metric").alias("_mc"), "metric_name"))
    return priced.join(names, priced["metric"] == names["_mc"], "left").drop("_mc")


def invoice_id(customer: Column, start: Column, end: Column) -> Column:
    """Stable id: 'inv_' + first 16 hex digits of SHA-256 of '<customer>:<start ms>:<end ms>'."""
    key = F.concat_ws(":", customer, epoch_ms(start).cast("string"), epoch_ms(end).cast("string"))
    return F.concat(F.lit("inv_"), F.substring(F.sha2(key, 256), 1, 16))


def invoices(periods: DataFrame, lines: DataFrame, currency: str = "USD",
             generated_at: _dt.datetime | None = None) -> DataFrame:
    """One draft invoice per distinct billing period, with or without lines."""
    p = periods.select(*PERIOD).distinct()
    totals = lines.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("_n"), F.sum("subtotal").alias("_s"))
    stamp = F.lit(generated_at) if generated_at is not None else F.current_timestamp()
    return p.join(totals, PERIOD, "left").select(
        *PERIOD, invoice_id(F.col("customer_id"), F.col("period_start"), F.col("period_end")).alias("invoice_id"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("line_count"),
        F.coalesce(F.col("_s"), F.lit(0)).cast(MONEY).alias("subtotal"),
        F.lit(currency).alias("currency"), F.lit("draft").alias("status"),
        stamp.cast("timestamp").alias("generated_at"))
