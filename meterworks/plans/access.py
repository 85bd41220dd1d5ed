"""Access jobs: key validity, authentication outcomes, batch scope, rate limits,
key audits, and the events endpoint replayed over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators import access as X
from meterworks.plans.ingest import Ingest, with_earlier_runs
from meterworks.session import cut_lineage
from meterworks.sources import batches as SB
from meterworks.sources.tables import Tables


class _Access:
    """The shared plan: key intervals -> keyed requests -> scope -> outcomes -> limits."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.t = Tables(spark, folder)
        self.requests = self.t.api_requests
        self.batches = self.t.event_batches
        self.validity = X.key_validity(self.t.api_key_changes)
        self.keyed = X.with_keys(self.requests, self.validity)

    def lookup(self) -> DataFrame:
        """Raw batches parsed once per job into a small per-batch table (verdict and
        named customers), materialised so every lookup reads it instead of the bodies."""
        if getattr(self, "_lookup", None) is None:
            checked = SB.with_schema_check(self.batches)
            self._lookup = cut_lineage(X.batch_lookup(checked, SB.listed_customers(checked)))
        return self._lookup

    def schema(self) -> DataFrame:
        return self.lookup().select(F.col("_b").alias("batch_id"), "schema_ok")

    def customers(self) -> DataFrame:
        return self.lookup().select("_b", "_customers")

    def scope(self) -> DataFrame:
        return X.batch_scope(self.keyed, self.customers())

    def authorized(self) -> DataFrame:
        return X.authorize(X.with_scope(self.keyed, self.customers()))

    def decisions(self, authorized: DataFrame | None = None) -> DataFrame:
        a = self.authorized() if authorized is None else authorized
        return X.rate_limit(X.counted_requests(a, self.schema()))


def key_validity(spark: SparkSession, folder: str) -> DataFrame:
    """One validity interval per provisioned key, with owner, name and rate limit."""
    return X.key_validity(Tables(spark, folder).api_key_changes)


def batch_scope_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per request with a batch: does any event name a customer other than the key's?"""
    return _Access(spark, folder).scope()


def authorize_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Authentication outcome and HTTP status of every logged request."""
    return _Access(spark, folder).authorized().select(
        "request_id", F.col("key_customer_id").alias("customer_id"), "status", "outcome")


def rate_limit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 60-second rate-limit decision for every counted request."""
    return _Access(spark, folder).decisions().drop("requested_at")


def key_access_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and UTC day: requests by final outcome."""
    a = _Access(spark, folder)
    authorized = a.authorized()
    return X.key_access_audit(authorized, a.schema(), a.decisions(authorized))


def revoked_key_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-public requests made with a key outside its validity interval."""
    return X.revoked_attempts(_Access(spark, folder).keyed)


def rate_limit_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and UTC day: peak trailing-minute count, tightest limit, denials."""
    return X.rate_limit_peaks(_Access(spark, folder).decisions())


def ingest_requests(spark: SparkSession, folder: str, workspace: str | None = None,
                    run_id: str | None = None) -> DataFrame:
    """The events endpoint replayed over the request log.

    Each request with a batch gets 400 (envelope schema), 401/403 (authentication,
    batch scope), 429 (rate limit) or 200; only the batches of 200 requests are
    ingested, in arrival order, with all ingestion sinks written. What earlier runs stored
    in the workspace is not accepted again.
    """
    a = _Access(spark, folder)
    authorized = a.authorized()
    schema = a.schema().select(F.col("batch_id").alias("_sb"), "schema_ok")
    limited = a.decisions(authorized).select(F.col("request_id").alias("_dr"), F.col("allowed").alias("_ok"))
    r = (authorized.where(F.col("batch_id").isNotNull())
         .join(schema, F.col("batch_id") == F.col("_sb"), "left")
         .join(limited, F.col("request_id") == F.col("_dr"), "left"))
    status = (F.when(F.col("schema_ok") == F.lit(False), F.lit(400))
              .when(F.col("status").isin(401, 403), F.col("status"))
              .when(F.col("_ok") == F.lit(False), F.lit(429)).otherwise(F.lit(200)))
    decided = r.select("request_id", "batch_id", F.col("key_customer_id").alias("customer_id"),
                       status.alias("http_status"))
    decided = cut_lineage(decided)
    admitted = decided.where(F.col("http_status") == 200).select(F.col("batch_id").alias("_ab")).distinct()
    batches = a.batches.join(admitted, a.batches["batch_id"] == admitted["_ab"], "left_semi")
    rows = with_earlier_runs(Ingest(spark, batches, a.t.usage_events, workspace, run_id)).run()
    counts = rows.groupBy(F.col("batch_id").alias("_cb")).agg(
        F.count_if(F.col("status") == "accepted").alias("_a"), F.count_if(F.col("status") == "duplicate").alias("_d"),
        F.count_if(F.col("status") == "invalid").alias("_f"))
    j = decided.join(counts, decided["batch_id"] == counts["_cb"], "left")
    ok = F.col("http_status") == 200

    def n(c):
        return F.when(ok, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("int")
    return j.select("request_id", "batch_id", "customer_id", F.col("http_status").cast("int").alias("status"),
                    n("_a").alias("accepted"), n("_d").alias("duplicates"), n("_f").alias("failed"))
