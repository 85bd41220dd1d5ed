"""Detection jobs: volume z-scores, hourly patterns, weekday baselines, the
baseline store, pattern checks, customer reports and merged alerts."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.times import to_date, to_datetime
from meterworks.operators import anomaly as A
from meterworks.operators import patterns as PT
from meterworks.operators import reports as R
from meterworks.operators import usage as U
from meterworks.operators.catalog import MetricCatalog
from meterworks.plans import defaults as D
from meterworks.session import cut_lineage, scratch_dir
from meterworks.sources.tables import Tables, read_if_exists


class _Detect:
    """Shared inputs of the detection jobs: events, catalog, customers, baseline versions.

    Report jobs that read the same per-day aggregates several times (history,
    today's check, patterns) compute them once and materialise them in the
    checkpoint folder, so the events table is scanned once per job.
    """

    def __init__(self, spark: SparkSession, folder: str, metric: str | None = None,
                 store_dir: str | None = None):
        self.spark = spark
        self.t = Tables(spark, folder)
        self.catalog = MetricCatalog.from_frame(self.t.metric_catalog)
        self.metric = metric
        self.events = self.t.usage_events
        self.customers = U.all_customers(self.events)
        self.store_dir = store_dir

    def one(self) -> MetricCatalog:
        return self.catalog.only(self.metric)

    def vectors(self, first=None, last=None) -> DataFrame:
        start = None if first is None else D.start_of_day(first)
        end = None if last is None else D.end_of_day(last)
        return PT.day_vectors(self.events, self.one(), start, end)

    def materialise(self, first: _dt.date, last: _dt.date) -> "_Detect":
        """Compute the per-day aggregates of [first, last] and the customer list once."""
        self.customers = cut_lineage(self.customers)
        self._window = cut_lineage(self.vectors(first, last))
        return self

    def window_vectors(self, first: _dt.date, last: _dt.date) -> DataFrame:
        w = getattr(self, "_window", None)
        if w is None:
            return self.vectors(first, last)
        return w.where(F.col("date").between(F.lit(first), F.lit(last)))

    def live_baselines(self, as_of: _dt.datetime) -> DataFrame:
        """The baselines live at a time. Of the store, only folders of dates whose versions can
        still live then are opened."""
        v = self.t.baseline_versions
        stored = read_if_exists(self.spark, self.store_dir) if self.store_dir else None
        if stored is not None:
            oldest = as_of - _dt.timedelta(days=PT.STORE_TTL_DAYS)
            recent = F.col("built_on").between(F.lit(oldest.date()), F.lit(as_of.date()))
            v = v.unionByName(stored.where(recent).select(*v.columns))
        return PT.live_baselines(v, as_of)

    def check_day(self, day: _dt.date, as_of: _dt.datetime) -> DataFrame:
        days = PT.vectors_for_range(self.window_vectors(day, day), self.customers, self.metric, day, day)
        return PT.pattern_check(days, self.live_baselines(as_of))

    def history(self, today: _dt.date, days: int, as_of: _dt.datetime) -> DataFrame:
        first = today - _dt.timedelta(days=days)
        vectors = self.window_vectors(first, today)
        daily = vectors.select("customer_id", "metric", "date", F.col("day_value").alias("value"))
        checks = PT.pattern_check(vectors, self.live_baselines(as_of))
        return R.usage_history(daily, checks)


def _report_args(today, days, as_of):
    today = to_date(today)
    if not 1 <= days <= 90:
        raise ValueError("days must be 1-90")
    as_of = D.end_of_day(today) if as_of is None else to_datetime(as_of)
    return today, days, as_of


def volume_baseline(spark: SparkSession, folder: str, period_start=D.start_of_day(D.TODAY),
                    baseline_days: int = 30) -> DataFrame:
    """Mean, sample deviation and count of daily values in the N days before a period."""
    d = _Detect(spark, folder)
    return A.volume_baseline(d.events, d.customers, d.catalog, to_datetime(period_start), baseline_days).drop("_lo")


def zscore_anomalies(spark: SparkSession, folder: str, period_start=D.start_of_day(D.TODAY),
                     period_end=D.end_of_day(D.TODAY), baseline_days: int = 30, threshold: float = 3.0) -> DataFrame:
    """Each customer's metric value for a period, graded normal, warning or critical."""
    d = _Detect(spark, folder)
    return A.zscore_anomalies(d.events, d.customers, d.catalog, to_datetime(period_start), to_datetime(period_end),
                              baseline_days, threshold)


def anomaly_sweep(spark: SparkSession, folder: str, first=D.SWEEP_START, last=D.RANGE_END, baseline_days: int = 30,
                  threshold: float = 3.0, workspace: str | None = None) -> DataFrame:
    """Critical volume days of every customer and metric in a date range, written as a
    table partitioned by date and returned as read back."""
    d = _Detect(spark, folder)
    rows = A.anomaly_sweep(d.events, d.catalog, to_date(first), to_date(last), baseline_days, threshold)
    out = f"{workspace or scratch_dir(spark, 'anomalies')}/anomalies"
    rows = rows.select(*A.SWEEP_COLUMNS)
    swept_again = read_if_exists(spark, out)
    rows = cut_lineage(rows)
    stale = []
    if swept_again is not None:  # days of the range that now have no anomalies
        dates = swept_again.where(F.col("date").between(F.lit(to_date(first)), F.lit(to_date(last)))).select("date").distinct()
        stale = [r.date for r in dates.join(rows, "date", "left_anti").collect()]
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(out)
    for day in stale:
        rows.drop("date").limit(0).write.mode("overwrite").parquet(f"{out}/date={day}")
    swept = F.col("date").between(F.lit(to_date(first)), F.lit(to_date(last)))
    return spark.read.schema(rows.schema).parquet(out).where(swept).select(*A.SWEEP_COLUMNS)


def hourly_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's normalised 24-slot hourly shape per metric and UTC date."""
    d = _Detect(spark, folder)
    return PT.day_vectors(d.events, d.catalog).drop("day_value")


def vectors_for_range(spark: SparkSession, folder: str, metric: str = "api_calls", first=D.RANGE_START,
                      last=D.RANGE_END) -> DataFrame:
    """A shape for every customer and date of a closed range; idle days are zeros."""
    d = _Detect(spark, folder, metric)
    first, last = to_date(first), to_date(last)
    return PT.vectors_for_range(d.vectors(first, last), d.customers, metric, first, last)


def weekday_baselines(spark: SparkSession, folder: str, today=D.TODAY, days: int = 30,
                      metric: str = "api_calls") -> DataFrame:
    """Mean shapes and volumes per customer and weekday over the N days ending yesterday."""
    if not 7 <= days <= 90:
        raise ValueError("days must be 7-90")
    d = _Detect(spark, folder, metric)
    today = to_date(today)
    return PT.weekday_baselines(d.vectors(today - _dt.timedelta(days=days), today - _dt.timedelta(days=1)),
                                metric, today, days)


def baseline_build_report(spark: SparkSession, folder: str, today=D.TODAY, days: int = 30,
                          metric: str = "api_calls") -> DataFrame:
    """Per customer: days used by the build and the weekdays built, Sunday first."""
    d = _Detect(spark, folder, metric)
    return PT.build_report(weekday_baselines(spark, folder, today, days, metric), d.customers, metric)


def baseline_store(spark: SparkSession, folder: str, as_of=D.end_of_day(D.TODAY),
                   store_dir: str | None = None) -> DataFrame:
    """The live weekday baselines as of a time (newest write within 90 days)."""
    d = _Detect(spark, folder, store_dir=store_dir)
    return d.live_baselines(to_datetime(as_of))


def _build_dir(store_dir: str, updated_at: _dt.datetime, metric: str) -> str:
    return f"{store_dir}/built_on={updated_at:%Y-%m-%d}/build={updated_at:%Y%m%dT%H%M%S}-{metric}"


def append_baselines(baselines: DataFrame, store_dir: str, updated_at: _dt.datetime, metric: str) -> None:
    """Append a metric's built baselines to the store as versions written at ``updated_at``.

    Each build lands in its own ``build=`` folder written in overwrite mode, so a
    retried build replaces its own versions and never duplicates them; earlier
    versions are never rewritten.
    """
    (baselines.select("customer_id", "metric", "weekday", "vector", "avg_volume",
                      F.lit(updated_at).cast("timestamp").alias("updated_at"))
     .write.mode("overwrite").parquet(_build_dir(store_dir, updated_at, metric)))


def baseline_refresh(spark: SparkSession, folder: str, today=D.TODAY, days: int = 30, metric: str = "api_calls",
                     build_at=D.BASELINE_BUILD_AT, store_dir: str | None = None) -> DataFrame:
    """Rebuild weekday baselines for all customers, append them as new versions and
    return the build report."""
    store_dir = store_dir or f"{scratch_dir(spark, 'baselines')}/store"
    built = weekday_baselines(spark, folder, today, days, metric)
    append_baselines(built, store_dir, to_datetime(build_at), metric)
    d = _Detect(spark, folder, metric, store_dir=store_dir)
    saved = spark.read.schema(d.t.baseline_versions.schema).parquet(
        _build_dir(store_dir, to_datetime(build_at), metric))
    counts = built.select(*PT.KEY, "days_used")
    return PT.build_report(saved.join(counts, PT.KEY), d.customers, metric)


def baseline_coverage(spark: SparkSession, folder: str, as_of=D.end_of_day(D.TODAY)) -> DataFrame:
    """Which customer and metric pairs have live baselines, and for how many weekdays."""
    d = _Detect(spark, folder)
    return PT.coverage(d.live_baselines(to_datetime(as_of)), d.customers, d.catalog)


def pattern_similarity(spark: SparkSession, folder: str, metric: str = "api_calls", first=D.RANGE_START,
                       last=D.RANGE_END, as_of=D.end_of_day(D.TODAY)) -> DataFrame:
    """Cosine similarity of each day's shape with its weekday's live baseline."""
    d = _Detect(spark, folder, metric)
    first, last = to_date(first), to_date(last)
    days = PT.vectors_for_range(d.vectors(first, last), d.customers, metric, first, last)
    live = d.live_baselines(to_datetime(as_of)).select(
        *PT.KEY, F.col("vector").alias("_bv"))
    return days.join(live, PT.KEY).select("customer_id", "metric", "date", "weekday",
                                          PT.cosine(F.col("vector"), F.col("_bv")).alias("similarity"))


def fraud_check(spark: SparkSession, folder: str, date=D.TODAY, metric: str = "api_calls",
                as_of=D.end_of_day(D.TODAY)) -> DataFrame:
    """Per customer: does the day's hourly shape depart from its weekday baseline
    while the volume stays normal?"""
    d = _Detect(spark, folder, metric)
    return d.check_day(to_date(date), to_datetime(as_of)).select(*PT.CHECK_COLUMNS)


def baseline_backfill(spark: SparkSession, folder: str, first=D.RANGE_START, last=D.RANGE_END, days: int = 30,
                      metric: str = "api_calls") -> DataFrame:
    """Replay a daily rebuild-then-check cycle over a date range in one plan.

    The build each date d would run (today = d, written at d 00:00) comes from a
    range window; the baseline live at d 00:00 comes from an as-of pass over the
    saved versions plus those builds; each day is then checked against it.
    """
    d = _Detect(spark, folder, metric)
    first, last = to_date(first), to_date(last)
    vectors = cut_lineage(d.vectors(first - _dt.timedelta(days=days), last))
    built = PT.rolling_weekday_baselines(vectors, metric, first, last, days).select(
        *PT.KEY, "vector", "avg_volume", F.to_timestamp(F.col("date").cast("string")).alias("updated_at"))
    versions = d.t.baseline_versions.where(F.col("metric") == metric).unionByName(built)
    days_df = PT.vectors_for_range(vectors, d.customers, metric, first, last)
    probes = days_df.select("customer_id", "metric", "weekday", "date",
                            F.to_timestamp(F.col("date").cast("string")).alias("as_of"))
    live = PT.baselines_as_of_each_day(versions, probes)
    return PT.pattern_check(days_df, live).select(*PT.CHECK_COLUMNS)


def usage_history(spark: SparkSession, folder: str, today=D.TODAY, days: int = 30, metric: str = "api_calls",
                  as_of=None) -> DataFrame:
    """Daily totals over the report window, each day flagged by the pattern check."""
    today, days, as_of = _report_args(today, days, as_of)
    return _Detect(spark, folder, metric).history(today, days, as_of)


def _today(spark, folder, today, days, metric, as_of, with_history: bool = False):
    today, days, as_of = _report_args(today, days, as_of)
    d = _Detect(spark, folder, metric)
    if with_history:
        d.materialise(today - _dt.timedelta(days=days), today)
    check = d.check_day(today, as_of)
    return d, today, days, as_of, check


def pattern_comparison(spark: SparkSession, folder: str, today=D.TODAY, days: int = 30, metric: str = "api_calls",
                       as_of=None) -> DataFrame:
    """Per customer and hour: today's actual usage against the baseline's expectation."""
    _, _, _, _, check = _today(spark, folder, today, days, metric, as_of)
    return R.pattern_comparison(check)


def usage_summary(spark: SparkSession, folder: str, today=D.TODAY, days: int = 30, metric: str = "api_calls",
                  as_of=None) -> DataFrame:
    """Per customer: window total, anomalous days and today's similarity in percent."""
    d, today, days, as_of, check = _today(spark, folder, today, days, metric, as_of, with_history=True)
    return R.usage_summary(d.history(today, days, as_of), check, d.customers, metric)


def alert_status(spark: SparkSession, folder: str, today=D.TODAY, days: int = 30, metric: str = "api_calls",
                 as_of=None) -> DataFrame:
    """Per customer: today's grade - no data, fraud, pattern warning or all clear."""
    _, _, _, _, check = _today(spark, folder, today, days, metric, as_of)
    return R.alert_grade(check)


def customer_dashboard(spark: SparkSession, folder: str, today=D.TODAY, days: int = 30, metric: str = "api_calls",
                       as_of=None) -> DataFrame:
    """Every customer's dashboard document in one plan."""
    d, today, days, as_of, check = _today(spark, folder, today, days, metric, as_of, with_history=True)
    history = d.history(today, days, as_of)
    summary = R.usage_summary(history, check, d.customers, metric)
    return R.customer_dashboard(history, check, summary, R.alert_grade(check))


def _pattern_checks_each_day(d: _Detect, first: _dt.date, last: _dt.date) -> DataFrame:
    """Pattern check of every customer and date, against the store as of the end of that date."""
    days_df = PT.vectors_for_range(d.vectors(first, last), d.customers, d.metric, first, last)
    probes = days_df.select("customer_id", "metric", "weekday", "date",
                            (F.to_timestamp(F.date_add("date", 1).cast("string"))
                             - F.expr("INTERVAL 1 MILLISECOND")).alias("as_of"))
    live = PT.baselines_as_of_each_day(d.t.baseline_versions.where(F.col("metric") == d.metric), probes)
    return PT.pattern_check(days_df, live)


def combined_alerts(spark: SparkSession, folder: str, first=D.SWEEP_START, last=D.RANGE_END,
                    baseline_days: int = 30, threshold: float = 3.0, metric: str = "api_calls") -> DataFrame:
    """Volume anomalies and pattern deviations merged per customer, metric and day."""
    d = _Detect(spark, folder, metric)
    first, last = to_date(first), to_date(last)
    volume = A.anomaly_sweep(d.events, d.one(), first, last, baseline_days, threshold)
    return R.combined_alerts(volume, _pattern_checks_each_day(d, first, last))


def threshold_tuning(spark: SparkSession, folder: str, first=D.SWEEP_START, last=D.RANGE_END, metric: str = "api_calls",
                     baseline_days: int = 30, volume: Sequence[float] = (2, 2.5, 3, 3.5, 4, 5),
                     similarity: Sequence[float] = (0.5, 0.7, 0.8, 0.85, 0.9, 0.95)) -> DataFrame:
    """How many customer days each candidate threshold of the two detectors would have flagged.

    Volume counts every customer on every date, idle days too; a day is flagged if its
    z-score, up or down, reaches the threshold. Pattern counts the days that have a live
    baseline and flags those less similar to it than the threshold.
    """
    d = _Detect(spark, folder, metric)
    first, last = to_date(first), to_date(last)
    scored = A.scored_days(d.events, d.one(), first, last, baseline_days)
    days = PT.date_spine(d.customers, metric, first, last).join(scored, ["customer_id", "metric", "date"], "left")
    deviations = days.select("customer_id", F.coalesce(F.abs("z_raw"), F.lit(0.0)).alias("score"))
    shapes = _pattern_checks_each_day(d, first, last).where("has_baseline").select("customer_id", F.col("similarity_raw").alias("score"))
    return (R.threshold_counts(deviations, "volume", volume, lambda score, limit: score >= limit)
            .unionByName(R.threshold_counts(shapes, "pattern", similarity, lambda score, limit: score < limit)))


def detection_run(spark: SparkSession, folder: str, date=D.TODAY, baseline_days: int = 30, threshold: float = 3.0,
                  metric: str = "api_calls", workspace: str | None = None) -> DataFrame:
    """Daily detection job for one date: writes that day's volume anomalies, pattern
    checks and merged alerts (replacing only that metric's partitions of that date) and returns the
    alerts as read back."""
    day = to_date(date)
    workspace = workspace or scratch_dir(spark, "detection")
    d = _Detect(spark, folder, metric)
    volume = cut_lineage(A.anomaly_sweep(d.events, d.one(), day, day, baseline_days, threshold))
    checks = cut_lineage(_pattern_checks_each_day(d, day, day))
    alerts = R.combined_alerts(volume, checks)
    for frame, name in ((volume.select(*A.SWEEP_COLUMNS), "anomalies"),
                        (checks.select(*PT.CHECK_COLUMNS), "fraud_checks"), (alerts, "alerts")):
        # The partition is named outright, so a day without rows replaces its old ones too.
        frame.drop("metric", "date").write.mode("overwrite").parquet(f"{workspace}/{name}/metric={metric}/date={day}")
    back = (spark.read.schema(alerts.drop("metric", "date").schema).parquet(f"{workspace}/alerts/metric={metric}/date={day}")
            .withColumns({"metric": F.lit(metric), "date": F.lit(day)}))
    return back.select("customer_id", "metric", "date", "alert_type", "severity", "z_score", "similarity",
                       "volume_change_percent")
