"""Usage aggregation: metering events into quantities and rolling them up.

One metric aggregate serves every grain: COUNT rows carry a quantity of 1,
and a metric's value is ``max(quantity)`` for MAX metrics, ``sum(quantity)``
otherwise. Aggregations are partial-then-final hash aggregates, so a customer
holding a large share of the rows costs one row per map task in the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions import json as J
from meterworks.functions.numbers import QTY
from meterworks.functions.times import collect_span, to_datetime
from meterworks.operators.catalog import MetricCatalog
from meterworks.session import cut_lineage

EMPTY_DIMENSION = "(empty)"


def time_range(col: Column, start=None, end=None, mode: str = "closed") -> Column | None:
    """Predicate for ``col`` in a range: 'closed' [start, end], 'half_open' [start, end),
    or 'dates' (whole UTC dates from a first to a last date, inclusive)."""
    cond = None
    if mode == "dates":
        if start is not None:
            cond = col >= F.lit(to_datetime(start))
        if end is not None:
            nxt = F.lit(to_datetime(end) + _dt.timedelta(days=1))
            cond = (col < nxt) if cond is None else cond & (col < nxt)
        return cond
    if start is not None:
        cond = col >= F.lit(to_datetime(start))
    if end is not None:
        upper = (col < F.lit(to_datetime(end))) if mode == "half_open" else (col <= F.lit(to_datetime(end)))
        cond = upper if cond is None else cond & upper
    return cond


def _where(df: DataFrame, cond: Column | None) -> DataFrame:
    return df if cond is None else df.where(cond)


def events_between(events: DataFrame, start=None, end=None, mode: str = "closed") -> DataFrame:
    """Events with ``timestamp`` in a range (see :func:`time_range`).

    When the events carry the ``event_date`` partition column of the stored table,
    the matching date bounds are added as well, so whole date folders are pruned
    before any file is opened (a timestamp predicate alone only skips row groups).
    """
    out = _where(events, time_range(F.col("timestamp"), start, end, mode))
    if "event_date" in events.columns and (start is not None or end is not None):
        lo = None if start is None else to_datetime(start).date()
        hi = None if end is None else to_datetime(end).date()
        if lo is not None:
            out = out.where(F.col("event_date") >= F.lit(lo))
        if hi is not None:
            out = out.where(F.col("event_date") <= F.lit(hi))
    return out


def events_on(events: DataFrame, dates: list[_dt.date], column: str = "timestamp") -> DataFrame:
    """Events with a time on any of the given UTC dates. The scan gets one range for each run of
    successive dates, and the dates themselves if the table is partitioned by them."""
    runs: list[list[_dt.date]] = []
    for day in sorted(dates):
        if runs and (day - runs[-1][1]).days == 1:
            runs[-1][1] = day
        else:
            runs.append([day, day])
    ranges = [time_range(F.col(column), a, b, "dates") for a, b in runs]
    out = events.where(reduce(or_, ranges) if ranges else F.lit(False))
    return out.where(F.col("event_date").isin(dates)) if dates and column == "timestamp" and "event_date" in events.columns else out


def scan_events(events: DataFrame, customers=None, event_types=("api_request",),
                start=None, end=None, mode: str = "closed") -> DataFrame:
    """Stored events of the given customers and exact event types within a time range.

    Every literal predicate is pushed to the Parquet scan."""
    cond = None
    if event_types is not None:
        cond = F.col("event_type").isin(list(event_types))
    if customers is not None:
        c = F.col("customer_id").isin(list(customers))
        cond = c if cond is None else cond & c
    return _where(events_between(events, start, end, mode), cond)


def _properties(catalog: MetricCatalog) -> dict[str, list[str]]:
    """The metered properties of each event type; the n-th one's quantity is column ``_q<n>``."""
    return {t: sorted({m.property for m in catalog.metrics if m.event_type == t and m.property and m.aggregation != "COUNT"}) for t in catalog.event_types}


def _with_quantities(events: DataFrame, catalog: MetricCatalog, cols: list[str], dimension: str | None = None) -> DataFrame:
    """Events of metered types: ``cols``, the quantities named by :func:`_properties` and, if
    asked for, ``dimension_value``. Each value and its kind are worked out once, in columns of
    their own: as parts of one expression they would be anew in each of its branches."""
    base = events.where(F.col("event_type").isin(catalog.event_types))
    props = _properties(catalog)
    parse_when = F.lit(True) if dimension is not None else F.col("event_type").isin([t for t, ps in props.items() if ps])
    parsed = base.select(*cols, F.when(parse_when, J.parse(F.col("properties"))).alias("_pv"))
    values = []
    for i in range(max(map(len, props.values()), default=0)):
        fields = [F.when(F.col("event_type") == t, J.field(F.col("_pv"), ps[i])) for t, ps in props.items() if i < len(ps)]
        values.append(F.coalesce(*fields).alias(f"_v{i}"))
    extra = []
    if dimension is not None:
        text = J.value_text(J.field(F.col("_pv"), dimension))
        extra.append(F.when(text.isNull() | (text == ""), F.lit(EMPTY_DIMENSION)).otherwise(text).alias("dimension_value"))
    kinds = [J.kind(F.col(f"_v{i}")).alias(f"_k{i}") for i in range(len(values))]
    return parsed.select(*cols, *extra, *values).select("*", *kinds).select(
        *cols, *["dimension_value"] * len(extra), *[J.quantity(F.col(f"_v{i}"), F.col(f"_k{i}")).alias(f"_q{i}") for i in range(len(values))])


def _of_property(catalog: MetricCatalog, value: Callable[[int], Column], default: Column) -> Column:
    """``value(n)`` if metric ``_m`` measures the n-th property of the event type, else the default."""
    for event_type, props in _properties(catalog).items():
        for i, prop in enumerate(props):
            default = F.when((F.col("event_type") == event_type) & (F.col("_m.property") == prop), value(i)).otherwise(default)
    return default


def metered(events: DataFrame, catalog: MetricCatalog, keep: tuple[str, ...] = (),
            dimension: str | None = None) -> DataFrame:
    """Events matched to every catalog metric of their exact event type, with quantities.

    Columns: transaction_id, customer_id, event_type, timestamp, metric, aggregation,
    quantity, plus ``keep`` columns and, when ``dimension`` is given, ``dimension_value``
    (the property's text as sent, '(empty)' when absent, null or blank).

    The payload is parsed once per event, before the event fans out to its metrics.
    """
    cols = ["transaction_id", "customer_id", "event_type", "timestamp", *keep]
    staged = _with_quantities(events, catalog, cols, dimension).select("*", F.explode(catalog.metrics_for_type(F.col("event_type"))).alias("_m"))
    one = F.lit(1).cast(QTY)
    qty = _of_property(catalog, lambda i: F.col(f"_q{i}"), one)
    out = [*cols, F.col("_m.metric").alias("metric"), F.col("_m.aggregation").alias("aggregation"),
           F.when(F.col("_m.aggregation") == "COUNT", one).otherwise(qty).alias("quantity")]
    if dimension is not None:
        out.append("dimension_value")
    return staged.select(*out)


def meter_events(events: DataFrame, catalog: MetricCatalog) -> DataFrame:
    return metered(events, catalog)


def metric_value(agg_col: str = "aggregation", qty: str = "quantity") -> Column:
    """Aggregate expression: the max for MAX metrics, the sum otherwise (COUNT sums ones).

    ``agg_col`` must be a grouping key, so the choice is constant per group and the
    aggregate keeps fixed-width buffers (hash aggregation, no sort)."""
    return F.when(F.col(agg_col) == "MAX", F.max(qty)).otherwise(F.sum(qty)).cast(QTY)


def all_customers(events: DataFrame) -> DataFrame:
    """Distinct customer ids of the stored events (reads one column)."""
    return events.select("customer_id").distinct()


def usage_single_metric(events: DataFrame, catalog: MetricCatalog, metric: str, aggregation: str,
                        start=None, end=None) -> DataFrame:
    """One metric per customer over a closed period; customers without rows get 0."""
    m = catalog.get(metric, aggregation)
    one = MetricCatalog([m])
    rows = metered(scan_events(events, None, [m.event_type], start, end), one)
    if aggregation == "COUNT":
        agg = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("v"))
        value = F.coalesce(F.col("v"), F.lit(0)).cast("bigint")
    else:
        fn = F.max if aggregation == "MAX" else F.sum
        agg = rows.groupBy("customer_id").agg(fn("quantity").alias("v"))
        value = F.coalesce(F.col("v"), F.lit(0)).cast(QTY)
    return (all_customers(events).join(agg, "customer_id", "left")
            .select("customer_id", F.lit(metric).alias("metric"), value.alias("value")))


def rank_within(df: DataFrame, key: str, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Adds ``rank`` (1, 2, ... in ``order``) within each ``key`` without a window per key.

    The rows are range-partitioned and sorted on (key, order), so one key's rows
    may span several tasks; each row's position in its task is read from
    ``monotonically_increasing_id`` (contiguous within a task), and the rows the
    same key holds in earlier tasks come from a small per-(key, task) count table.
    A key holding a third of all rows is thus ranked by many tasks, not one.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, F.col(key), *order).sortWithinPartitions(F.col(key), *order)
    # Materialised once: both branches below must see the same partitioning and ids.
    tagged = cut_lineage(ordered.select("*", F.spark_partition_id().alias("_part"),
                                        F.monotonically_increasing_id().alias("_row")))
    spans = tagged.groupBy(key, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(key, "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(offsets, [key, "_part"])
            .select("*", (F.col("_off") + F.col("_row") - F.col("_first") + 1).cast("int").alias("rank"))
            .drop("_part", "_row", "_first", "_off"))


def usage_by_dimension(events: DataFrame, catalog: MetricCatalog, metric: str, dimension: str,
                       start=None, end=None) -> DataFrame:
    """Per customer and dimension value: the metric value, the customer's total of the
    group values, and a rank (largest first, ties by dimension value).

    Totals are a grouped sum joined back; ranks come from :func:`rank_within`, so a
    customer with very many distinct values is not sorted in a single task.
    """
    m = catalog.get(metric)
    rows = metered(scan_events(events, None, [m.event_type], start, end), MetricCatalog([m]),
                   dimension=dimension)
    groups = rows.groupBy("customer_id", "dimension_value", "aggregation").agg(metric_value().alias("value"))
    groups = groups.select("customer_id", "dimension_value", "value")
    totals = groups.groupBy("customer_id").agg(F.sum("value").cast(QTY).alias("total"))
    ranked = rank_within(groups, "customer_id", [F.col("value").desc(), F.col("dimension_value").asc()])
    return ranked.join(totals, "customer_id").select("customer_id", "dimension_value", "value", "total", "rank")


def usage_by_region(events: DataFrame, catalog: MetricCatalog, metric: str, start=None, end=None) -> DataFrame:
    """A metric per UTC date and region of the events, over all customers."""
    m = catalog.get(metric)
    rows = metered(scan_events(events, None, [m.event_type], start, end), MetricCatalog([m]), dimension="region")
    return (rows.groupBy("metric", F.to_date("timestamp").alias("date"), F.col("dimension_value").alias("region"),
                         "aggregation").agg(metric_value().alias("value")).drop("aggregation"))


def usage_by_event_type(events: DataFrame, start=None, end=None) -> DataFrame:
    """Event counts per customer and exact event type, plus one total row per customer."""
    rows = events_between(events, start, end)
    rolled = (rows.rollup("customer_id", "event_type")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.grouping("customer_id").alias("_gc"), F.grouping("event_type").alias("_ge")))
    return rolled.where(F.col("_gc") == 0).select(
        "customer_id", "event_type", (F.col("_ge") == 1).alias("is_total"), F.col("events").cast("bigint"))


def metered_in_periods(events: DataFrame, periods: DataFrame, catalog: MetricCatalog) -> DataFrame:
    """Metered events with each distinct period of their customer that they lie in."""
    # Join conditions never reach the Parquet scan; the periods' overall span does.
    lo, hi = collect_span(periods, F.col("period_start"), F.col("period_end"))
    rows = metered(events if lo is None else events_between(events, lo, hi), catalog)
    return rows.join(
        periods.select(F.col("customer_id").alias("_pc"), "period_start", "period_end"),
        (F.col("customer_id") == F.col("_pc"))
        & (F.col("timestamp") >= F.col("period_start")) & (F.col("timestamp") <= F.col("period_end"))).drop("_pc")


def usage_to_date(events: DataFrame, periods: DataFrame, catalog: MetricCatalog) -> DataFrame:
    """Per period, metric and UTC date with events: the metric's value from the period's start
    to the end of that date.

    Events are aggregated by date first, so the running totals go over at most one row a date."""
    p = periods.select("customer_id", "period_start", "period_end").distinct()
    keys = ["customer_id", "period_start", "period_end", "metric", "aggregation"]
    days = (metered_in_periods(events, p, catalog).groupBy(*keys, F.to_date("timestamp").alias("date"))
            .agg(metric_value().alias("value")))
    so_far = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    value = F.when(F.col("aggregation") == "MAX", F.max("value").over(so_far)).otherwise(F.sum("value").over(so_far))
    return days.select(*keys[:-1], "date", value.cast(QTY).alias("value"))


def uncharged_usage(events: DataFrame, periods: DataFrame, catalog: MetricCatalog, priced: DataFrame) -> DataFrame:
    """Stored usage that no invoice charges for, by its first reason: ``type_spelling`` (a
    metered type but for case and outer white space), ``no_metric``, ``no_period``,
    ``no_price`` or ``no_quantity``. Metrics with a price are in ``priced (metric_code)``.

    Each event meets one row with all periods of its customer, so it is never multiplied.
    The catalog is small by definition and broadcast: a few event types would make a few tasks.
    """
    def plain(event_type: Column) -> Column:
        trimmed = F.regexp_replace(event_type, r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")
        return F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    spark = events.sparkSession
    metrics = catalog.frame(spark).join(priced.select(F.col("metric_code").alias("metric")).distinct().withColumn("priced", F.lit(True)), "metric", "left")
    metrics = metrics.select("event_type", "metric", "aggregation", "property", F.col("priced").isNotNull().alias("priced"))
    known = metrics.select(plain(F.col("event_type")).alias("plain")).distinct().withColumn("respelt", F.lit(True))
    spans = periods.where("customer_id is not null").groupBy("customer_id").agg(F.collect_set(F.struct("period_start", "period_end")).alias("spans"))
    # Written down, its size is known, and a customer with many events can be split in the join.
    spans = cut_lineage(spans)
    rows = (events.join(F.broadcast(metrics), "event_type", "left").withColumn("plain", plain(F.col("event_type"))).join(F.broadcast(known), "plain", "left")
            .join(spans, "customer_id", "left"))
    in_period = F.exists("spans", lambda p: F.col("timestamp").between(p["period_start"], p["period_end"]))
    value = F.try_element_at(J.as_map(J.parse(F.col("properties"))), F.col("property"))
    reason = (F.when(F.col("metric").isNull(), F.when(F.col("respelt"), "type_spelling").otherwise("no_metric"))
              .when(~F.coalesce(in_period, F.lit(False)), "no_period").when(~F.col("priced"), "no_price")
              .when((F.col("aggregation") != "COUNT") & ~J.has_quantity(value), "no_quantity"))
    return (rows.select("customer_id", "event_type", "metric", "timestamp", reason.alias("reason")).where("reason is not null")
            .groupBy("customer_id", "event_type", "metric", "reason")
            .agg(F.count(F.lit(1)).alias("events"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")))


def usage_for_periods(events: DataFrame, periods: DataFrame, catalog: MetricCatalog) -> DataFrame:
    """Every catalog metric for each distinct billing period; periods without rows give 0.

    Events join their customer's periods on ``customer_id`` with the closed time range
    as a join condition. Spark broadcasts the periods if they are few bytes; otherwise it
    is a sort-merge join where adaptive execution splits a hot customer's partition.
    """
    p = periods.select("customer_id", "period_start", "period_end").distinct()
    return _by_period(metered_in_periods(events, p, catalog), p, catalog)


def _by_period(rows: DataFrame, periods: DataFrame, catalog: MetricCatalog) -> DataFrame:
    """The value of every metric for each period, from rows with a ``quantity`` in their period."""
    agg = (rows.groupBy("customer_id", "period_start", "period_end", "metric", "aggregation")
           .agg(metric_value().alias("value")).drop("aggregation"))
    grid = periods.select("*", F.explode(catalog.metric_structs()).alias("_m")).select(
        "customer_id", "period_start", "period_end", F.col("_m.metric").alias("metric"),
        F.col("_m.unit").alias("unit"), F.col("_m.ordinal").alias("ordinal"))
    return grid.join(agg, ["customer_id", "period_start", "period_end", "metric"], "left").select(
        "customer_id", "period_start", "period_end", "metric", "unit",
        F.coalesce(F.col("value"), F.lit(0).cast(QTY)).alias("value"), "ordinal")


def usage_by_hour(events: DataFrame, catalog: MetricCatalog, *keep: str) -> DataFrame:
    """Metric value per customer and ``hour`` (its start), and per value of the ``keep`` columns.

    Values of one hour can be merged, as :func:`metric_value` does with quantities. Hours are
    added up by event type, and fan out to the type's metrics afterwards."""
    rows = _with_quantities(events, catalog, ["customer_id", "event_type", "timestamp", *keep])
    totals = [F.count(F.lit(1)).cast(QTY).alias("_n")]
    for q in [c for c in rows.columns if c.startswith("_q")]:
        totals += [F.sum(q).alias(f"{q}_SUM"), F.max(q).alias(f"{q}_MAX")]
    hours = rows.groupBy(*keep, "customer_id", "event_type", F.date_trunc("hour", "timestamp").alias("hour")).agg(*totals)
    largest = F.col("_m.aggregation") == "MAX"
    value = _of_property(catalog, lambda i: F.when(largest, F.col(f"_q{i}_MAX")).otherwise(F.col(f"_q{i}_SUM")),
                         F.when(largest, F.lit(1)).otherwise(F.col("_n")))
    value = F.when(F.col("_m.aggregation") == "COUNT", F.col("_n")).otherwise(value).cast(QTY)
    return hours.select("*", F.explode(catalog.metrics_for_type(F.col("event_type"))).alias("_m")).select(
        *keep, "customer_id", "_m.metric", "_m.aggregation", "hour", value.alias("value"))


def usage_from_hours(hours: DataFrame, events: DataFrame, periods: DataFrame, catalog: MetricCatalog) -> DataFrame:
    """The result of :func:`usage_for_periods`, from the :func:`usage_by_hour` of the same events.

    Of the events themselves, only those of dates on which a period starts or ends within an
    hour are read. Times are whole milliseconds, so a period that ends one before an hour
    covers the hour before it.
    """
    ms = F.expr("interval 1 millisecond")
    start, end = F.col("period_start"), F.col("period_end")
    p = periods.select("customer_id", "period_start", "period_end").distinct()
    # Whole hours lie in [first, after).
    first = F.date_trunc("hour", start + F.expr("interval 1 hour") - ms)
    spans = p.withColumn("first", first).withColumn("after", F.date_trunc("hour", end + ms))
    ends = F.array(F.struct(start.alias("lo"), F.least(end, F.col("first") - ms).alias("hi")),
                   F.struct(F.greatest("first", "after").alias("lo"), end.alias("hi")))
    partial = cut_lineage(spans.select(*p.columns, F.inline(ends)).where("lo <= hi"))

    def within(rows: DataFrame, spans: DataFrame, condition: Column) -> DataFrame:
        joined = rows.join(spans.withColumnRenamed("customer_id", "_pc"), (F.col("customer_id") == F.col("_pc")) & condition)
        return joined.select(*p.columns, "metric", "aggregation", "quantity")

    lo, hi = collect_span(periods, start, end)
    whole = within(_where(hours, time_range(F.col("hour"), lo, hi)).withColumnRenamed("value", "quantity"), spans,
                   (F.col("hour") >= F.col("first")) & (F.col("hour") < F.col("after")))
    dates = [r[0] for r in partial.select(F.to_date("lo")).distinct().collect()]
    rest = within(metered(events_on(events, dates), catalog), partial, F.col("timestamp").between(F.col("lo"), F.col("hi")))
    return _by_period(whole.unionByName(rest), p, catalog)


def daily_usage(events: DataFrame, catalog: MetricCatalog, start=None, end=None) -> DataFrame:
    """Metric value per customer and UTC date; dates without rows are absent."""
    rows = metered(events_between(events, start, end), catalog)
    return (rows.groupBy("customer_id", "metric", F.to_date("timestamp").alias("date"), "aggregation")
            .agg(metric_value().alias("value")).drop("aggregation"))


def hourly_usage(events: DataFrame, catalog: MetricCatalog, start=None, end=None) -> DataFrame:
    """Metric value per customer, UTC date and hour of day; empty hours are absent."""
    rows = metered(events_between(events, start, end), catalog)
    return (rows.groupBy("customer_id", "metric", F.to_date("timestamp").alias("date"),
                         F.hour("timestamp").alias("hour"), "aggregation")
            .agg(metric_value().alias("value")).drop("aggregation"))
