"""Laws of the jobs that write: reruns, replacement and completeness."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from meterworks.plans import access, billing, detection, ingest

UTC = dt.timezone.utc


def test_billing_cycle_never_bills_a_period_twice(spark, sf001, workspace):
    first = billing.billing_cycle(spark, sf001, workspace=workspace)
    keys = {r.idempotency_key for r in first.collect()}
    assert keys and all(r.period_end < dt.datetime(2027, 1, 1, 6) for r in first.collect())
    again = billing.billing_cycle(spark, sf001, run_at="2027-03-01T06:00:00Z", workspace=workspace)
    assert keys.isdisjoint({r.idempotency_key for r in again.collect()})
    ledger = spark.read.parquet(f"{workspace}/ledger")
    assert ledger.count() == ledger.select("idempotency_key").distinct().count()
    fresh = {r.idempotency_key: r.total_amount_cents for r in billing.billing_run(spark, sf001).collect()}
    assert all(fresh[r.idempotency_key] == r.total_amount_cents for r in first.collect())


def test_refreshed_baselines_are_live_at_build_time(spark, sf001, workspace):
    store = f"{workspace}/store"
    report = detection.baseline_refresh(spark, sf001, store_dir=store)
    built = detection.weekday_baselines(spark, sf001)
    live = detection.baseline_store(spark, sf001, as_of="2026-12-31T06:00:00Z", store_dir=store)
    j = built.join(live.select("customer_id", "metric", "weekday", F.col("vector").alias("v2"),
                               F.col("avg_volume").alias("a2")), ["customer_id", "metric", "weekday"])
    assert j.count() == built.count()
    assert j.where((F.col("vector") != F.col("v2")) | (F.col("avg_volume") != F.col("a2"))).count() == 0
    assert report.groupBy().sum("days_used").collect()[0][0] == built.groupBy().sum("days_used").collect()[0][0]


def test_detection_rerun_replaces_only_its_day(spark, sf001, workspace):
    # The returned rows are read back from the written table, so count them before a rerun replaces it.
    n30 = detection.detection_run(spark, sf001, date="2026-12-30", workspace=workspace).count()
    n31 = detection.detection_run(spark, sf001, date="2026-12-31", workspace=workspace).count()
    again = detection.detection_run(spark, sf001, date="2026-12-31", workspace=workspace).count()
    stored = spark.read.parquet(f"{workspace}/alerts")
    assert stored.where(F.col("date") == "2026-12-30").count() == n30
    assert stored.where(F.col("date") == "2026-12-31").count() == n31 == again


def test_archive_holds_each_accepted_event_once(spark, sf001, workspace):
    objects = ingest.archive_events(spark, sf001, workspace=workspace)
    assert objects.where(F.col("event_count") != F.size("events")).count() == 0
    archived = objects.select("batch_id", F.explode("events").alias("e")).select(
        "batch_id", F.col("e.transaction_id").alias("transaction_id"))
    statuses = ingest.ingest_event_batches(spark, sf001)
    accepted = statuses.where("status = 'accepted'").select("batch_id", "transaction_id")
    assert archived.exceptAll(accepted).count() == 0 and accepted.exceptAll(archived).count() == 0


def test_ingest_rerun_adds_no_rows(spark, sf001, workspace):
    first = ingest.write_events(spark, sf001, workspace=workspace).count()
    second = ingest.write_events(spark, sf001, workspace=workspace).count()
    assert first == second
    assert spark.read.parquet(f"{workspace}/events").count() == first


def test_retried_billing_cycle_keeps_its_output(spark, sf001, workspace):
    first = {tuple(r) for r in billing.billing_cycle(spark, sf001, workspace=workspace).collect()}
    assert first and {tuple(r) for r in billing.billing_cycle(spark, sf001, workspace=workspace).collect()} == first
    assert spark.read.parquet(f"{workspace}/ledger").count() == len(first)
    assert spark.read.parquet(f"{workspace}/runs").count() > 0


def test_replay_keeps_stored_events_and_accepts_nothing_twice(spark, sf001, workspace):
    stored = ingest.write_events(spark, sf001, workspace=workspace).count()
    accepted = ingest.replay_archive(spark, sf001, workspace=workspace).where("status = 'accepted'").count()
    assert ingest.replay_archive(spark, sf001, workspace=workspace).where("status = 'accepted'").count() == 0
    assert spark.read.parquet(f"{workspace}/events").count() == stored + accepted


def test_jobs_of_two_metrics_keep_each_others_output(spark, sf001, workspace):
    store = f"{workspace}/store"
    detection.baseline_refresh(spark, sf001, store_dir=store)
    before = spark.read.parquet(store).count()
    detection.baseline_refresh(spark, sf001, metric="bandwidth", store_dir=store)
    kinds = {r.metric: r["count"] for r in spark.read.parquet(store).groupBy("metric").count().collect()}
    assert kinds["api_calls"] == before and kinds["bandwidth"] > 0
    n = detection.detection_run(spark, sf001, workspace=workspace).count()
    detection.detection_run(spark, sf001, metric="bandwidth", workspace=workspace)
    assert spark.read.parquet(f"{workspace}/alerts").where("metric = 'api_calls'").count() == n


def test_sweeps_replace_only_their_days(spark, sf001, workspace):
    early = detection.anomaly_sweep(spark, sf001, "2026-12-01", "2026-12-10", workspace=workspace).count()
    late = detection.anomaly_sweep(spark, sf001, "2026-12-11", "2026-12-31", workspace=workspace).count()
    assert early and late and spark.read.parquet(f"{workspace}/anomalies").count() == early + late
    assert detection.anomaly_sweep(spark, sf001, "2026-12-11", "2026-12-31", threshold=1e300, workspace=workspace).where("abs(z_score) < 1e300").count() == 0


def _stored_once(spark, workspace):
    stored = spark.read.parquet(f"{workspace}/events")
    return stored.count() == stored.select("transaction_id").distinct().count() > 0


@pytest.mark.parametrize("stopped_at", ["write_events_table", "write_accepted_ids", "record_run"])
def test_stopped_replay_stores_each_event_once(spark, sf001, workspace, monkeypatch, stopped_at):
    write = getattr(ingest, stopped_at)

    def stop(*args, **more):
        if more.get("finished", True):  # let the run begin
            raise InterruptedError
        write(*args, **more)

    with monkeypatch.context() as patched:
        patched.setattr(ingest, stopped_at, stop)
        with pytest.raises(InterruptedError):
            ingest.replay_archive(spark, sf001, workspace=workspace)
    accepted = ingest.replay_archive(spark, sf001, workspace=workspace).where("status = 'accepted'").count()
    assert accepted == spark.read.parquet(f"{workspace}/events").count() == ingest.stored_events(spark, workspace).count()
    assert _stored_once(spark, workspace)


def test_jobs_that_share_a_workspace_store_each_event_once(spark, sf001, workspace):
    ingest.ingest_event_batches(spark, sf001, workspace=workspace)
    again = access.ingest_requests(spark, sf001, workspace=workspace)
    assert again.agg(F.sum("accepted")).collect()[0][0] == 0
    ingest.replay_archive(spark, sf001, workspace=workspace)
    recovered = ingest.replay_quarantine(spark, sf001, workspace=workspace)
    assert recovered.where("status = 'accepted'").count() > 0
    assert ingest.replay_quarantine(spark, sf001, workspace=workspace).where("status = 'accepted'").count() == 0
    assert _stored_once(spark, workspace)
