"""Time-of-day pattern detection: hourly shape vectors, weekday baselines, the
versioned baseline store, cosine similarity and the pattern (fraud) check.

A day's shape is a 24-slot vector built from the day's hourly values (at most 24
rows a day, no Python).
Baselines are slot-wise means, so each day weighs the same. Every per-day loop
of a request/response design becomes a grouping key or a range window here.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.numbers import half_up
from meterworks.functions.times import WEEKDAYS, weekday_name
from meterworks.operators.catalog import MetricCatalog
from meterworks.operators.usage import events_between, metered

HOURS = 24
SIMILARITY_THRESHOLD = 0.9
VOLUME_THRESHOLD = 50.0
STORE_TTL_DAYS = 90
KEY = ["customer_id", "metric", "weekday"]


def zeros() -> Column:
    return F.array_repeat(F.lit(0.0), HOURS)


def day_vectors(events: DataFrame, catalog: MetricCatalog, start=None, end=None) -> DataFrame:
    """Per customer, metric and UTC date with metered rows: the normalised 24-slot shape.

    Slot h is the hour's value (count, sum, or max for MAX metrics); ``total_count``
    is the sum of the slots; ``vector`` is slots / total (24 zeros when total is 0).
    ``day_value`` is the day's own value (for MAX metrics the true daily maximum,
    the largest hourly maximum, which can differ from the sum of hourly maxima).

    Two aggregations: events to hourly values (one small aggregate per event row),
    then at most 24 hourly rows per day folded into the vector. A day's hours are brought
    together first, so that no task holds a wide row for each of the hours.
    """
    rows = metered(events_between(events, start, end), catalog)
    is_max = F.col("aggregation") == "MAX"
    hourly = (rows.groupBy("customer_id", "metric", "aggregation", F.to_date("timestamp").alias("date"),
                           F.hour("timestamp").alias("_h"))
              .agg(F.when(is_max, F.max("quantity")).otherwise(F.sum("quantity")).alias("_v")))
    days = ["customer_id", "metric", "aggregation", "date"]
    by_hour = F.map_from_entries(F.collect_list(F.when(F.col("_h").isNotNull(), F.struct("_h", "_v"))))
    day_value = F.when(is_max, F.max("_v")).otherwise(F.sum("_v")).cast("decimal(24,6)")
    agg = hourly.repartition(*days).groupBy(*days).agg(by_hour.alias("_hours"), day_value.alias("day_value"))
    slots = F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda h: F.coalesce(
        F.try_element_at("_hours", h), F.lit(0)).cast("decimal(38,6)"))
    agg = agg.select("*", slots.alias("_slots"))
    total = F.aggregate("_slots", F.lit(0).cast("decimal(38,6)"), lambda acc, x: (acc + x).cast("decimal(38,6)"))
    with_total = agg.select("customer_id", "metric", "date", "_slots", "day_value",
                            total.cast("double").alias("total_count"))
    vector = F.when(F.col("total_count") == 0, zeros()).otherwise(
        F.transform("_slots", lambda x: x.cast("double") / F.col("total_count")))
    return with_total.select("customer_id", "metric", "date", weekday_name(F.col("date")).alias("weekday"),
                             vector.alias("vector"), "total_count", "day_value")


def date_spine(customers: DataFrame, metric: str, first: _dt.date, last: _dt.date) -> DataFrame:
    """Every customer x every date of a closed range, for one metric."""
    return customers.select(
        "customer_id", F.lit(metric).alias("metric"),
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))


def vectors_for_range(vectors: DataFrame, customers: DataFrame, metric: str,
                      first: _dt.date, last: _dt.date) -> DataFrame:
    """A shape for every customer and date of the range; idle dates get zeros."""
    v = vectors.where((F.col("metric") == metric) & F.col("date").between(F.lit(first), F.lit(last))).select(
        "customer_id", "metric", "date", "vector", "total_count")
    spine = date_spine(customers, metric, first, last)
    return spine.join(v, ["customer_id", "metric", "date"], "left").select(
        "customer_id", "metric", "date", weekday_name(F.col("date")).alias("weekday"),
        F.coalesce(F.col("vector"), zeros()).alias("vector"),
        F.coalesce(F.col("total_count"), F.lit(0.0)).alias("total_count"))


def weekday_baselines(vectors: DataFrame, metric: str, today: _dt.date, days: int) -> DataFrame:
    """Slot-wise mean shape and mean volume per customer and weekday over the ``days``
    dates ending yesterday, using only days with a positive total."""
    if not 1 <= days <= 366:
        raise ValueError("days out of range")
    first = today - _dt.timedelta(days=days)
    last = today - _dt.timedelta(days=1)
    used = vectors.where((F.col("metric") == metric) & F.col("date").between(F.lit(first), F.lit(last))
                         & (F.col("total_count") > 0))
    return used.groupBy(*KEY).agg(
        F.array(*[F.avg(F.col("vector")[i]) for i in range(HOURS)]).alias("vector"),
        F.avg("total_count").alias("avg_volume"),
        F.count(F.lit(1)).cast("int").alias("days_used"))


def weekday_order(weekday: Column) -> Column:
    """0 for sunday ... 6 for saturday."""
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(WEEKDAYS))):
        expr = F.when(weekday == name, F.lit(i)).otherwise(expr)
    return expr


def build_report(baselines: DataFrame, customers: DataFrame, metric: str) -> DataFrame:
    """Per customer: days used and weekday names built, Sunday first."""
    per = baselines.groupBy("customer_id", "metric").agg(
        F.sum("days_used").alias("_d"),
        F.sort_array(F.collect_list(F.struct(weekday_order(F.col("weekday")).alias("o"),
                                             F.col("weekday").alias("w")))).alias("_ws"))
    grid = customers.select("customer_id", F.lit(metric).alias("metric"))
    return grid.join(per, ["customer_id", "metric"], "left").select(
        "customer_id", "metric", F.coalesce(F.col("_d"), F.lit(0)).cast("int").alias("days_used"),
        F.coalesce(F.transform("_ws", lambda s: s["w"]), F.array().cast("array<string>")).alias("weekdays"))


def live_baselines(versions: DataFrame, as_of: _dt.datetime, ttl_days: int = STORE_TTL_DAYS) -> DataFrame:
    """The newest version per key written in (as_of - ttl, as_of]; older keys are not live."""
    lo = as_of - _dt.timedelta(days=ttl_days)
    live = versions.where((F.col("updated_at") > F.lit(lo)) & (F.col("updated_at") <= F.lit(as_of)))
    newest = live.groupBy(*KEY).agg(F.max_by(F.struct("vector", "avg_volume", "updated_at"),
                                             F.col("updated_at")).alias("_v"))
    return newest.select(*KEY, "_v.vector", "_v.avg_volume", "_v.updated_at")


def coverage(store: DataFrame, customers: DataFrame, catalog: MetricCatalog) -> DataFrame:
    counts = store.groupBy("customer_id", "metric").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    grid = customers.select("customer_id", F.explode(F.array(*[F.lit(c) for c in catalog.codes])).alias("metric"))
    n = F.coalesce(F.col("_n"), F.lit(0))
    return grid.join(counts, ["customer_id", "metric"], "left").select(
        "customer_id", "metric", (n > 0).alias("has_baseline"), n.alias("live_weekdays"))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity of two equal-length vectors; 0 when either is all zeros."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot / (na * nb))


def pattern_check(days: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score day shapes against the weekday baseline joined to each day.

    ``days`` has customer_id, metric, date, weekday, vector, total_count; ``baselines``
    has customer_id, metric, weekday (or date), vector, avg_volume. Returns unrounded
    ``similarity_raw`` and ``change_raw`` plus the graded, rounded check columns.
    """
    b = baselines.select(*[F.col(c) for c in baselines.columns if c not in ("vector", "avg_volume", "updated_at")],
                         F.col("vector").alias("_bv"), F.col("avg_volume").alias("_ba"))
    keys = [c for c in b.columns if c not in ("_bv", "_ba")]
    j = days.join(b, keys, "left")
    has = F.col("_bv").isNotNull()
    s = F.when(has, cosine(F.col("vector"), F.col("_bv"))).otherwise(F.lit(1.0))
    change = F.when(has & (F.col("_ba") > 0),
                    (F.col("total_count") - F.col("_ba")) / F.col("_ba") * F.lit(100.0)).otherwise(F.lit(0.0))
    staged = j.select("*", s.alias("similarity_raw"), change.alias("change_raw"), has.alias("has_baseline"))
    low = F.col("similarity_raw") < SIMILARITY_THRESHOLD
    big = F.abs(F.col("change_raw")) >= VOLUME_THRESHOLD
    is_fraud = F.col("has_baseline") & low & ~big
    deviation = (F.when(~F.col("has_baseline"), F.lit(None).cast("string"))
                 .when(low & big, F.lit("both")).when(low, F.lit("pattern")).when(big, F.lit("volume")))
    return staged.select(
        "*",
        half_up(F.col("similarity_raw"), 3).alias("similarity"),
        half_up(F.col("change_raw"), 1).alias("volume_change_percent"),
        is_fraud.alias("is_fraud"),
        F.when(is_fraud, F.lit("pattern")).alias("fraud_type"),
        deviation.alias("deviation_type"),
        F.col("vector").alias("current_vector"),
        F.coalesce(F.col("_bv"), zeros()).alias("baseline_vector"),
        F.coalesce(F.col("_ba"), F.lit(0.0)).alias("baseline_volume"))


CHECK_COLUMNS = ["customer_id", "metric", "date", "similarity", "volume_change_percent", "is_fraud", "fraud_type",
                 "deviation_type", "current_vector", "baseline_vector", "baseline_volume"]


def baselines_as_of_each_day(versions: DataFrame, probes: DataFrame, ttl_days: int = STORE_TTL_DAYS) -> DataFrame:
    """As-of lookup: for each probe (customer_id, metric, weekday, date, as_of) the newest
    version of that key with updated_at in (as_of - ttl, as_of].

    One time-ordered pass per key (versions and probes interleaved, probes after
    versions written at the same instant) carries the latest version forward, so
    no probe is paired with every version.
    """
    v = versions.select(*KEY, F.col("updated_at").alias("t"), F.lit(0).alias("k"),
                        F.lit(None).cast("date").alias("date"),
                        F.struct("vector", "avg_volume", "updated_at").alias("ver"))
    p = probes.select(*KEY, F.col("as_of").alias("t"), F.lit(1).alias("k"), "date",
                      F.lit(None).cast(v.schema["ver"].dataType).alias("ver"))
    w = Window.partitionBy(*KEY).orderBy("t", "k").rowsBetween(Window.unboundedPreceding, 0)
    carried = v.unionByName(p).select("*", F.last("ver", ignorenulls=True).over(w).alias("_latest"))
    found = carried.where(F.col("k") == 1).select(*KEY, "date", "t", "_latest")
    live = F.col("_latest.updated_at") > (F.col("t") - F.expr(f"INTERVAL {ttl_days} DAYS"))
    return found.where(F.col("_latest").isNotNull() & live).select(
        *KEY, "date", F.col("_latest.vector").alias("vector"), F.col("_latest.avg_volume").alias("avg_volume"))


def rolling_weekday_baselines(vectors: DataFrame, metric: str, first: _dt.date, last: _dt.date,
                              days: int) -> DataFrame:
    """The weekday baselines a daily rebuild would produce on every date d of
    [first, last] (built with today = d), without looping over dates.

    For key (customer, metric, weekday) and date d the build averages that
    weekday's days with a positive total in [d - days, d - 1]: a range window
    over day numbers, probed at every date of the range.
    """
    lo = first - _dt.timedelta(days=days)
    used = vectors.where((F.col("metric") == metric) & F.col("date").between(F.lit(lo), F.lit(last))
                         & (F.col("total_count") > 0)).select(
        *KEY, "date", "vector", "total_count", F.lit(0).alias("k"))
    pairs = used.select("customer_id", "metric").distinct()
    probes = pairs.select("customer_id", "metric",
                          F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    weekdays = F.explode(F.array(*[F.lit(w) for w in WEEKDAYS]))  # each build makes all seven
    probes = probes.select("customer_id", "metric", weekdays.alias("weekday"), "date",
                           F.lit(None).cast("array<double>").alias("vector"),
                           F.lit(None).cast("double").alias("total_count"), F.lit(1).alias("k"))
    dn = F.datediff(F.col("date"), F.lit(_dt.date(1970, 1, 1)))
    w = Window.partitionBy(*KEY).orderBy(dn).rangeBetween(-days, -1)
    rows = used.unionByName(probes)
    built = rows.select(
        *KEY, "date", "k",
        F.array(*[F.avg(F.col("vector")[i]).over(w) for i in range(HOURS)]).alias("vector"),
        F.avg("total_count").over(w).alias("avg_volume"),
        F.count("total_count").over(w).cast("int").alias("days_used"))
    return built.where((F.col("k") == 1) & (F.col("days_used") > 0)).drop("k")
