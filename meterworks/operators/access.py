"""API access analytics over the request log: key validity intervals,
authentication outcomes, batch scope, and the trailing 60-second rate limit.

The rate-limit count is computed without a per-customer window over raw
requests: requests are first counted per (customer, second); the trailing
59-second sums run in hour buckets of those counts, each bucket also holding a
copy of the previous hour's last 59 seconds; the position within a second is a
window over (customer, second). No task ever holds more than one customer-hour
of per-second counts, however large the customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.text import is_public_path, non_empty, url_path

DEFAULT_RATE_LIMIT = 100
WINDOW_SECONDS = 60
BUCKET_SECONDS = 3600
EVENTS_PATH = "/v1/events"


def left_join_lookup(df: DataFrame, other: DataFrame, key: str, other_key: str) -> DataFrame:
    """``df`` left-joined to the lookup ``other`` on ``df[key] == other[other_key]``.

    Spark broadcasts a lookup of few bytes. In a sort-merge join all rows without a key
    meet in one partition, which adaptive execution splits as it does any hot key.
    """
    return df.join(other, df[key] == other[other_key], "left")


def batch_lookup(checked_batches: DataFrame, batch_events: DataFrame) -> DataFrame:
    """One row per batch: its envelope verdict and its events' named customers with counts.

    ``checked_batches`` has batch_id and schema_ok; ``batch_events`` has batch_id and
    customer_id. A batch holds at most 1,000 listed events, so each list is bounded.
    """
    per = (batch_events.where(F.col("customer_id").isNotNull())
           .groupBy("batch_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("batch_id").agg(F.collect_list(F.struct("customer_id", "n")).alias("_customers")))
    return (checked_batches.select("batch_id", "schema_ok").join(per, "batch_id", "left")
            .select(F.col("batch_id").alias("_b"), "schema_ok", "_customers"))


def key_validity(changes: DataFrame) -> DataFrame:
    """One validity interval per provisioned key: owner, name and limit from its earliest
    provision; valid until the earliest revoke at or after that provision."""
    c = changes.distinct()
    prov = (c.where(F.col("action") == "provision").groupBy("key_hash")
            .agg(F.min_by(F.struct("changed_at", "customer_id", "name", "rate_limit"), F.col("changed_at")).alias("p")))
    prov = prov.select("key_hash", F.col("p.customer_id").alias("customer_id"), F.col("p.name").alias("name"),
                       F.coalesce(F.col("p.rate_limit"), F.lit(DEFAULT_RATE_LIMIT)).cast("int").alias("rate_limit"),
                       F.col("p.changed_at").alias("valid_from"))
    rev = c.where(F.col("action") == "revoke").select(F.col("key_hash").alias("_rk"), F.col("changed_at").alias("_rt"))
    ends = (prov.join(rev, (prov["key_hash"] == rev["_rk"]) & (rev["_rt"] >= prov["valid_from"]))
            .groupBy("key_hash").agg(F.min("_rt").alias("valid_to")))
    return prov.join(ends, "key_hash", "left").select("key_hash", "customer_id", "name", "rate_limit",
                                                      "valid_from", "valid_to")


def valid_at(t: Column, valid_from: Column, valid_to: Column) -> Column:
    return (valid_from <= t) & (valid_to.isNull() | (t < valid_to))


def with_keys(requests: DataFrame, validity: DataFrame) -> DataFrame:
    """Adds the presented key's validity record (``k_*`` columns) and ``key_valid``."""
    v = validity.select(F.col("key_hash").alias("_kh"), F.col("customer_id").alias("k_customer"),
                        F.col("rate_limit").alias("k_limit"), F.col("valid_from").alias("k_from"),
                        F.col("valid_to").alias("k_to"))
    j = left_join_lookup(requests, v, "key_hash", "_kh").drop("_kh")
    ok = F.coalesce(valid_at(F.col("requested_at"), F.col("k_from"), F.col("k_to")), F.lit(False))
    return j.select("*", ok.alias("key_valid"),
                    F.when(ok, F.col("k_customer")).alias("key_customer_id"))


def batch_customers(batch_events: DataFrame) -> DataFrame:
    """Per batch: its events' named customers with counts (see :func:`batch_lookup`)."""
    per = (batch_events.where(F.col("customer_id").isNotNull())
           .groupBy("batch_id", "customer_id").agg(F.count(F.lit(1)).alias("n")))
    return per.groupBy(F.col("batch_id").alias("_b")).agg(
        F.collect_list(F.struct("customer_id", "n")).alias("_customers"))


def with_scope(keyed: DataFrame, customers: DataFrame) -> DataFrame:
    """Adds ``foreign_events`` and ``scope_rejected`` to keyed requests: how many of the
    request's batch events name a customer other than the valid key's (null without a
    valid key or batch). ``customers`` is :func:`batch_customers`; the lookup is a plain
    join against it, so it also runs on a stream of requests."""
    j = left_join_lookup(keyed, customers.select("_b", "_customers"), "batch_id", "_b")
    kc = F.col("key_customer_id")
    empty = F.array().cast("array<struct<customer_id:string,n:bigint>>")
    foreign = F.aggregate(F.filter(F.coalesce(F.col("_customers"), empty), lambda c: c["customer_id"] != kc),
                          F.lit(0).cast("bigint"), lambda acc, c: acc + c["n"])
    known = kc.isNotNull() & F.col("batch_id").isNotNull()
    return j.select("*", F.when(known, foreign).cast("int").alias("foreign_events"),
                    F.when(known, foreign > 0).alias("scope_rejected")).drop("_b", "_customers")


def batch_scope(keyed: DataFrame, customers: DataFrame) -> DataFrame:
    """Per request with a batch: key customer, foreign event count and rejection."""
    return with_scope(keyed, customers).where(F.col("batch_id").isNotNull()).select(
        "request_id", "batch_id", "key_customer_id", "foreign_events", F.col("scope_rejected").alias("rejected"))


def authorize(scoped: DataFrame) -> DataFrame:
    """Authentication outcome and status per request (see :func:`with_scope`), in rule order."""
    path = url_path(F.col("url"))
    kc = F.col("key_customer_id")
    # Null-safe: a named customer differs from a key that has no customer.
    mismatch = ((non_empty(F.col("query_customer_id")) & ~F.col("query_customer_id").eqNullSafe(kc))
                | (non_empty(F.col("body_customer_id")) & ~F.col("body_customer_id").eqNullSafe(kc)))
    outcome = (F.when(is_public_path(path), F.lit("public"))
               .when(~non_empty(F.col("key_hash")), F.lit("missing_key"))
               .when(~F.col("key_valid"), F.lit("invalid_key"))
               .when(mismatch, F.lit("wrong_customer"))
               .when(F.coalesce(F.col("scope_rejected"), F.lit(False)), F.lit("wrong_customer"))
               .otherwise(F.lit("allowed")))
    status = (F.when(outcome.isin("public", "allowed"), F.lit(200))
              .when(outcome.isin("missing_key", "invalid_key"), F.lit(401)).otherwise(F.lit(403)))
    return scoped.select("*", outcome.alias("outcome"), status.alias("status"))


def is_events_post(method: Column, url: Column) -> Column:
    return (method == "POST") & (url_path(url) == EVENTS_PATH)


def rate_limit(counted: DataFrame) -> DataFrame:
    """Trailing-minute decision for each counted request.

    ``counted`` has request_id, customer_id, requested_at and rate_limit. The count is
    the customer's counted requests in whole seconds s-59..s-1 plus those of second s
    up to and including this one in (requested_at, request_id) order.
    """
    sec = F.unix_seconds(F.col("requested_at"))
    c = counted.select("request_id", "customer_id", "requested_at", "rate_limit", sec.alias("sec"))
    per_sec = c.groupBy("customer_id", "sec").agg(F.count(F.lit(1)).alias("n"))
    bucket = F.floor(F.col("sec") / BUCKET_SECONDS)
    home = per_sec.select("customer_id", "sec", "n", bucket.alias("bucket"), F.lit(True).alias("home"))
    spill = per_sec.where(F.col("sec") % BUCKET_SECONDS >= BUCKET_SECONDS - (WINDOW_SECONDS - 1)).select(
        "customer_id", "sec", "n", (bucket + 1).alias("bucket"), F.lit(False).alias("home"))
    w = (Window.partitionBy("customer_id", "bucket").orderBy("sec")
         .rangeBetween(-(WINDOW_SECONDS - 1), -1))
    prior = (home.unionByName(spill).select("*", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("prior"))
             .where(F.col("home")).select("customer_id", "sec", "prior"))
    within = Window.partitionBy("customer_id", "sec").orderBy("requested_at", "request_id")
    # Null-safe: a key provisioned without a customer still has its requests counted (as one group).
    p = prior.select(F.col("customer_id").alias("_pc"), F.col("sec").alias("_ps"), "prior")
    j = (c.join(p, c["customer_id"].eqNullSafe(p["_pc"]) & (c["sec"] == p["_ps"])).drop("_pc", "_ps")
         .select("*", F.row_number().over(within).alias("_pos")))
    n = (F.col("prior") + F.col("_pos")).cast("int")
    return j.select("request_id", "customer_id", n.alias("window_count"), F.col("rate_limit").cast("int"),
                    (n <= F.col("rate_limit")).alias("allowed"),
                    F.greatest(F.lit(0), F.col("rate_limit") - n).cast("int").alias("remaining"),
                    F.lit(WINDOW_SECONDS).alias("reset_in_seconds"), "requested_at")


def counted_requests(authorized: DataFrame, schema: DataFrame) -> DataFrame:
    """Requests the limiter counts: allowed ones, less event posts whose batch fails the
    envelope schema (those are rejected before the limiter)."""
    bad = schema.where(~F.col("schema_ok")).select(F.col("batch_id").alias("_bb"))
    a = authorized.where(F.col("outcome") == "allowed")
    a = left_join_lookup(a, bad, "batch_id", "_bb").where(
        ~(is_events_post(F.col("method"), F.col("url")) & F.col("_bb").isNotNull())).drop("_bb")
    return a.select("request_id", F.col("key_customer_id").alias("customer_id"), "requested_at",
                    F.col("k_limit").alias("rate_limit"))


def revoked_attempts(requests_keyed: DataFrame) -> DataFrame:
    """Non-public requests presenting a provisioned key outside its validity interval."""
    r = requests_keyed.where(~is_public_path(url_path(F.col("url"))) & F.col("k_from").isNotNull()
                             & ~F.col("key_valid"))
    revoked = F.col("k_to").isNotNull() & (F.col("requested_at") >= F.col("k_to"))
    off_ms = F.when(revoked, F.unix_millis("requested_at") - F.unix_millis("k_to")).otherwise(
        F.unix_millis("k_from") - F.unix_millis("requested_at"))
    return r.select("request_id", "key_hash", F.col("k_customer").alias("customer_id"), "requested_at",
                    F.when(revoked, F.lit("revoked")).otherwise(F.lit("not_yet_valid")).alias("state"),
                    F.floor(off_ms / 1000).cast("bigint").alias("seconds_off"))


def rate_limit_peaks(decisions: DataFrame) -> DataFrame:
    """Daily peaks of :func:`rate_limit` decisions."""
    return decisions.groupBy("customer_id", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.max("window_count").alias("peak_count"),
        F.count_if(~F.col("allowed")).alias("denied"), F.min("rate_limit").alias("min_limit"))


def key_access_audit(authorized: DataFrame, schema: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per non-empty key and UTC day: requests by final outcome (the six counts add up)."""
    bad = schema.where(~F.col("schema_ok")).select(F.col("batch_id").alias("_bb"))
    d = decisions.select(F.col("request_id").alias("_dr"), F.col("allowed").alias("_allowed"))
    keyed = authorized.where(non_empty(F.col("key_hash")))
    a = left_join_lookup(keyed, bad, "batch_id", "_bb")
    a = a.join(d, a["request_id"] == d["_dr"], "left")
    cat = (F.when(F.col("outcome") == "public", F.lit("public"))
           .when(is_events_post(F.col("method"), F.col("url")) & F.col("_bb").isNotNull(), F.lit("bad_batch"))
           .when(F.col("status") == 401, F.lit("invalid_key"))
           .when(F.col("status") == 403, F.lit("wrong_customer"))
           .when(F.col("_allowed") == F.lit(False), F.lit("rate_limited"))
           .otherwise(F.lit("served")))
    x = a.select("key_hash", F.to_date("requested_at").alias("day"), F.col("k_customer").alias("customer_id"),
                 cat.alias("c"))
    names = ["public", "invalid_key", "wrong_customer", "bad_batch", "rate_limited", "served"]
    return x.groupBy("key_hash", "day", "customer_id").agg(
        F.count(F.lit(1)).alias("requests"), *[F.count_if(F.col("c") == n).alias(n) for n in names])
