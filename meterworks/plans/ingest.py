"""Ingestion jobs: raw batch bodies through schema check, validation and
deduplication into the stored events table, the archive, a quarantine and
per-batch reports; plus archive replay and reconciliation."""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.times import collect_span, to_datetime
from meterworks.operators import ingest as I
from meterworks.plans import defaults as D
from meterworks.session import cut_lineage, scratch_dir
from meterworks.sources import batches as SB
from meterworks.sources.archive import archive_as_batches, archive_events_flat, in_date_range
from meterworks.sources.tables import Tables, read_if_exists

#: Files that the accepted ids of one date are spread over.
ID_FILES_PER_DATE = 16
EVENT_COLUMNS = ["transaction_id", "customer_id", "event_type", "timestamp", "properties", "ingested_at"]


class Ingest:
    """One ingestion run over a set of batches.

    ``history`` is the stored events table(s) whose ids block re-acceptance. Writes
    go under ``workspace`` in folders keyed by ``run_id``; every write overwrites
    its own run folder, so a retried or repeated run replaces its output instead
    of appending it twice, and the history read leaves the run's own rows out.
    """

    def __init__(self, spark: SparkSession, batches: DataFrame, history: DataFrame,
                 workspace: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.batches = batches
        self.lo, self.hi = collect_span(batches, F.col("received_at"), F.col("received_at"))
        self.span = None if self.lo is None else (self.hi - self.lo) / _dt.timedelta(days=1)
        self.run_id = run_id or self._input_id()
        self.workspace = workspace
        self.history_ids = I.history_from_events(history)
        self._parsed = None

    def _input_id(self) -> str:
        """A run id that depends on all batches: the same input gives the same one."""
        batch = F.xxhash64("batch_id", "received_at").cast("decimal(38,0)")
        row = self.batches.agg(F.count(F.lit(1)).alias("n"), F.sum(batch).alias("h")).collect()[0]
        return "run-" + hashlib.sha256(f"{self.lo}|{self.hi}|{row.n}|{row.h}".encode()).hexdigest()[:16]

    def history(self) -> DataFrame:
        h = self.history_ids
        if self.lo is not None:
            h = h.where((F.col("accepted_at") > F.lit(self.lo - _dt.timedelta(days=I.DEDUP_DAYS)))
                        & (F.col("accepted_at") <= F.lit(self.hi)))
        return h

    def parsed(self) -> DataFrame:
        """Bodies parsed, exploded and validated once, materialised in the checkpoint
        folder: every later step reads these rows instead of re-parsing JSON."""
        if self._parsed is None:
            rows = I.validate(SB.explode_events(SB.with_schema_check(self.batches))).select(*I.PARSED_COLUMNS)
            self._parsed = cut_lineage(rows)
        return self._parsed

    def labelled(self) -> DataFrame:
        """Every batch position with its status (see :meth:`run` for the written copy)."""
        return I.statuses(self.parsed(), self.history(), self.span)

    def _dir(self, name: str) -> str:
        return f"{self.workspace}/{name}/run_id={self.run_id}"

    def run(self) -> DataFrame:
        """Label, then write events, their ids, archive, quarantine and reports; returns the
        statuses.

        The labelled rows are written first and read back: every sink then derives
        from that fixed copy, so nothing downstream can re-run dedup against rows
        this run has just stored.
        """
        rows = self.store(self.labelled())
        accepted = rows.where(F.col("status") == "accepted")
        (I.archive_objects(accepted)
         .select("*", F.date_format("archive_date", "yyyy").alias("year"),
                 F.date_format("archive_date", "MM").alias("month"), F.date_format("archive_date", "dd").alias("day"))
         .write.mode("overwrite").partitionBy("year", "month", "day").json(self._dir("archive")))
        I.batch_report(self.batches, rows).write.mode("overwrite").parquet(self._dir("reports"))
        record_run(self.spark, self.workspace, self.run_id, finished=True)
        return rows

    def store(self, labelled: DataFrame) -> DataFrame:
        """Write the statuses, and from them the events, their ids and the quarantine; returns
        the statuses. The run counts as unfinished until its caller records otherwise."""
        if self.workspace is None:
            self.workspace = scratch_dir(self.spark, "ingest")
        record_run(self.spark, self.workspace, self.run_id, finished=False)
        labelled = labelled.select("batch_id", "received_at", "pos", "transaction_id", "customer_id", "event_type", "timestamp",
                                   "properties", "status", "reason")
        labelled.write.mode("overwrite").parquet(self._dir("statuses"))
        rows = self.spark.read.schema(labelled.schema).parquet(self._dir("statuses"))
        accepted = rows.where(F.col("status") == "accepted")
        write_events_table(I.stored_rows(accepted), self._dir("events"))
        write_accepted_ids(accepted, self._dir("accepted_ids"))
        (rows.where(F.col("status").isin("invalid", "rejected_batch"))
         .write.mode("overwrite").parquet(self._dir("quarantine")))
        return rows


def record_run(spark: SparkSession, workspace: str, run_id: str, finished: bool) -> None:
    """Note that a run began, or that it has written everything. Until then, other runs take
    no notice of its output, and a later run may replace it."""
    row = spark.createDataFrame([(run_id, finished)], "run_id string, finished boolean").coalesce(1)
    if not finished:
        row.write.mode("overwrite").parquet(f"{workspace}/runs/begun/run={run_id}")
    row.write.mode("overwrite").parquet(f"{workspace}/runs/done/run={run_id}")


def finished_runs(spark: SparkSession, workspace: str) -> DataFrame | None:
    """``run_id`` of each run that has written everything, as a copy that later records don't
    change; None if none was ever recorded."""
    done = read_if_exists(spark, f"{workspace}/runs/done")
    return None if done is None else cut_lineage(done.where("finished").select("run_id"))


def stored_events(spark: SparkSession, workspace: str) -> DataFrame | None:
    """The events that finished runs stored in a workspace; None before the first."""
    return _of_finished_runs(spark, workspace, "events")


def _of_finished_runs(spark: SparkSession, workspace: str, table: str) -> DataFrame | None:
    stored, done = read_if_exists(spark, f"{workspace}/{table}"), finished_runs(spark, workspace)
    return stored if stored is None or done is None else stored.join(done, "run_id", "left_semi")


def _run_to_replace(spark: SparkSession, workspace: str, kind: str) -> str:
    """The id of a run of this kind that was stopped before its end, so that its output gets
    replaced, or a new id. One run of a kind works in a workspace at a time."""
    begun, done = read_if_exists(spark, f"{workspace}/runs/begun"), finished_runs(spark, workspace)
    if begun is not None:
        stopped = begun.where(F.col("run_id").startswith(f"{kind}-"))
        stopped = stopped if done is None else stopped.join(done, "run_id", "left_anti")
        found = stopped.agg(F.min("run_id")).collect()[0][0]
        if found:
            return found
    return f"{kind}-{uuid.uuid4().hex[:16]}"


def write_events_table(rows: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write stored events partitioned by event_date, each file sorted by
    (customer_id, event_type, timestamp).

    Range partitioning on (event_date, customer_id, event_type, timestamp) spreads
    a large date, or a customer holding much of a date, over several tasks while
    keeping every output file in sort order. Empty input writes no files.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["event_date", "customer_id", "event_type", "timestamp"]
    (rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").partitionBy("event_date").parquet(path))


def write_accepted_ids(accepted: DataFrame, path: str) -> None:
    """Write the ids of accepted arrivals in one folder per acceptance date, so that a later
    run's 30-day history opens only the dates it needs."""
    (accepted.select("transaction_id", F.col("received_at").alias("accepted_at"),
                     F.to_date("received_at").alias("accepted_date"))
     .repartition("accepted_date", F.pmod(F.xxhash64("transaction_id"), F.lit(ID_FILES_PER_DATE)))
     .write.mode("overwrite").partitionBy("accepted_date").parquet(path))


def earlier_ids(spark: SparkSession, workspace: str, own_run: F.Column, first, last) -> DataFrame | None:
    """Ids that other, finished runs accepted in the 30 days before ``first`` and until ``last``."""
    stored = _of_finished_runs(spark, workspace, "accepted_ids")
    if stored is None or first is None:
        return None
    days = F.col("accepted_date").between(F.lit((first - _dt.timedelta(days=I.DEDUP_DAYS)).date()), F.lit(last.date()))
    return stored.where(days & ~own_run).select("transaction_id", "accepted_at")


def _ingest(spark, folder, workspace=None, run_id=None) -> Ingest:
    """An ingestion run over the folder's batches. With a ``workspace``, the history is
    the stored table plus the events earlier runs wrote there (never this run's own)."""
    t = Tables(spark, folder)
    return with_earlier_runs(Ingest(spark, t.event_batches, t.usage_events, workspace, run_id))


def with_earlier_runs(ing: Ingest) -> Ingest:
    """The run with the ids of all other runs in its workspace added to its history."""
    if ing.workspace:
        ids = earlier_ids(ing.spark, ing.workspace, F.col("run_id") == ing.run_id, ing.lo, ing.hi)
        if ids is not None:
            ing.history_ids = ing.history_ids.unionByName(ids)
    return ing


def read_event_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Raw batch bodies to one row per listed event (unreadable and empty batches kept)."""
    return SB.read_event_batches(Tables(spark, folder).event_batches)


def check_batch_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope schema check of every raw batch."""
    return SB.check_batch_schema(Tables(spark, folder).event_batches)


def validate_events(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Business rules over the events of schema-valid batches: valid, or the first reason.

    Failing events go to the table ``<workspace>/invalid_events`` with their reason and
    all their fields; a rerun replaces it."""
    ex = SB.explode_events(SB.with_schema_check(Tables(spark, folder).event_batches))
    judged = cut_lineage(I.validate(ex).where(F.col("schema_ok")).select(*I.PARSED_COLUMNS))
    workspace = workspace or scratch_dir(spark, "validate")
    (judged.where(~F.col("valid")).drop("schema_ok", "valid")
     .write.mode("overwrite").parquet(f"{workspace}/invalid_events"))
    return judged.select("batch_id", "pos", "transaction_id", "valid", "reason")


def dedup_against_history(spark: SparkSession, folder: str) -> DataFrame:
    """Valid arrivals whose id the stored events accepted within the previous 30 days."""
    ing = _ingest(spark, folder)
    valid = ing.parsed().where(F.col("valid"))
    return I.seen_in_history(valid, ing.history()).select("batch_id", "pos", "transaction_id", "seen")


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid arrival marked new or duplicate (history and earlier arrivals, 30-day rule)."""
    ing = _ingest(spark, folder)
    valid = ing.parsed().where(F.col("valid"))
    return I.dedup(valid, ing.history(), ing.span).select("batch_id", "pos", "transaction_id", "is_new")


def ingest_event_batches(spark: SparkSession, folder: str, workspace: str | None = None,
                         run_id: str | None = None) -> DataFrame:
    """Full ingestion run: statuses of every batch position, with all sinks written."""
    return _ingest(spark, folder, workspace, run_id).run().select(*I.STATUS_COLUMNS)


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: rejected flag, accepted/duplicate/failed counts and failures in order."""
    ing = _ingest(spark, folder)
    return I.batch_report(ing.batches, ing.labelled())


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion data-quality counts per customer id as sent and arrival day."""
    return I.rejection_summary(_ingest(spark, folder).labelled())


def write_events(spark: SparkSession, folder: str, workspace: str | None = None,
                 run_id: str | None = None) -> DataFrame:
    """Append this run's accepted events to the date-partitioned events table and return
    the rows it added, read back."""
    ing = _ingest(spark, folder, workspace, run_id)
    ing.run()
    schema = I.stored_rows(ing.parsed().where(F.lit(False)).withColumn("status", F.lit(None))).schema
    return spark.read.schema(schema).parquet(ing._dir("events")).select(*EVENT_COLUMNS, "event_date")


def archive_events(spark: SparkSession, folder: str, workspace: str | None = None,
                   run_id: str | None = None) -> DataFrame:
    """Archive each batch's accepted events as one object under its arrival date."""
    ing = _ingest(spark, folder, workspace, run_id)
    ing.run()
    back = spark.read.schema(
        "batch_id string, archive_date date, backed_up_at timestamp, event_count int, "
        f"events {I.ARCHIVE_EVENT}").json(ing._dir("archive"))
    return back.select("batch_id", "archive_date", "backed_up_at", "event_count", "events")


def replay_archive(spark: SparkSession, folder: str, first=None, last=None, workspace: str | None = None,
                   archive: DataFrame | None = None) -> DataFrame:
    """Re-run validation and dedup over archived events of a date range; only events
    missing from the stored table come back accepted (and are appended).

    Each replay writes a run of its own, and everything that earlier runs stored in the
    workspace counts as history, so replaying twice accepts nothing the second time. A replay
    that was stopped is replaced by the next one, so it stores no event twice either.
    ``archive`` takes the place of the folder's ``event_archive`` table; see
    :func:`~meterworks.sources.archive.written_archive` for one that ingestion wrote."""
    t = Tables(spark, folder)
    as_batches = archive_as_batches(t.event_archive if archive is None else archive, first, last)
    rows = _replay(spark, SB.with_schema_check(as_batches).withColumn("schema_ok", F.lit(True)), t.usage_events,
                   workspace or scratch_dir(spark, "replay"), "replay")
    return rows.select(F.col("batch_id").alias("object_key"), "pos", "transaction_id", "customer_id", "status", "reason")


def _replay(spark: SparkSession, checked: DataFrame, history: DataFrame, workspace: str, kind: str) -> DataFrame:
    """Ingest checked batches that are no live arrivals, against all that is stored."""
    run = with_earlier_runs(Ingest(spark, checked, history, workspace, _run_to_replace(spark, workspace, kind)))
    parsed = cut_lineage(I.validate(SB.explode_events(checked).where(F.col("pos").isNotNull())).select(*I.PARSED_COLUMNS))
    rows = run.store(I.statuses(parsed, run.history(), run.span))
    record_run(spark, workspace, run.run_id, finished=True)
    return rows


def replay_quarantine(spark: SparkSession, folder: str, run_at=D.REPLAY_AT, workspace: str | None = None) -> DataFrame:
    """Send the events that ingestion rejected again, each on its own, as if it came at ``run_at``.

    This recovers sound events that were lost with a rejected batch or had come too early.
    Ingestion runs first if the workspace has no finished run of these batches. Accepted
    events are stored as ingested at ``run_at``; the others are quarantined with the new
    reason. Of several copies of an id, the first sound one is accepted, and a second
    replay accepts nothing.
    """
    run_at = to_datetime(run_at)
    workspace = workspace or scratch_dir(spark, "quarantine")
    ing = _ingest(spark, folder, workspace)
    done = finished_runs(spark, workspace)
    if done is None or done.where(F.col("run_id") == ing.run_id).isEmpty():
        ing.run()
    rejected = spark.read.parquet(ing._dir("quarantine")).where(F.col("pos").isNotNull()).select("batch_id", "pos")
    single = SB.single_events(ing.batches).join(rejected, ["batch_id", "pos"], "left_semi")
    # Arrival order lives on in the batch names, as all events now come at one time.
    name = F.concat_ws("\x01", F.lpad(F.unix_micros("received_at").cast("string"), 20, "0"), "batch_id", F.lpad(F.col("pos").cast("string"), 9, "0"))
    again = single.select(name.alias("batch_id"), F.lit(None).cast("long").alias("request_id"), F.lit(run_at).alias("received_at"), "body")
    rows = _replay(spark, SB.with_schema_check(again), Tables(spark, folder).usage_events, workspace, "quarantine")
    first = F.split("batch_id", "\x01")
    return rows.select(first[1].alias("batch_id"), first[2].cast("int").alias("pos"), "transaction_id", "customer_id", "status", "reason")


def archive_reconcile(spark: SparkSession, folder: str, window_start=D.ARCHIVE_WINDOW_START) -> DataFrame:
    """Events present only in the archive or only in the stored table since a window start."""
    t = Tables(spark, folder)
    start = to_datetime(window_start)
    archived = archive_events_flat(in_date_range(t.event_archive, first=start)).where(
        F.col("backed_up_at") >= F.lit(start))
    a = archived.groupBy("transaction_id", "customer_id").agg(F.count(F.lit(1)).alias("_a"))
    s = (t.usage_events.where(F.col("ingested_at") >= F.lit(start))
         .groupBy("transaction_id", "customer_id").agg(F.count(F.lit(1)).alias("_s")))
    j = a.join(s, ["transaction_id", "customer_id"], "full_outer")
    return j.where(F.col("_a").isNull() | F.col("_s").isNull()).select(
        "transaction_id", "customer_id",
        F.when(F.col("_s").isNull(), F.lit("archive_only")).otherwise(F.lit("table_only")).alias("side"),
        F.coalesce(F.col("_a"), F.col("_s")).cast("int").alias("copies"))
