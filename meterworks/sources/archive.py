"""The raw archive: objects ``events/YYYY/MM/DD/<name>.json`` holding
``{"backed_up_at", "event_count", "events": [wire events]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions import json as J
from meterworks.functions.times import to_date


def _key_prefix(day) -> str:
    d = to_date(day)
    return f"events/{d:%Y/%m/%d}/"


def in_date_range(archive: DataFrame, first=None, last=None) -> DataFrame:
    """Objects whose key date lies in [first, last]. Keys sort by date, so this is a
    string range on ``object_key`` that reaches the Parquet scan."""
    cond = None
    if first is not None:
        cond = F.col("object_key") >= F.lit(_key_prefix(first))
    if last is not None:
        import datetime as _dt
        upper = F.col("object_key") < F.lit(_key_prefix(to_date(last) + _dt.timedelta(days=1)))
        cond = upper if cond is None else cond & upper
    return archive if cond is None else archive.where(cond)


def backed_up_at(body: F.Column) -> F.Column:
    text = J.string_value(J.field(J.parse(body), "backed_up_at"))
    return F.to_timestamp(text, "yyyy-MM-dd'T'HH:mm:ss.SSSX")


def written_archive(spark: SparkSession, path: str) -> DataFrame:
    """The objects that ingestion wrote below ``path``, as ``object_key, last_modified, body``."""
    lines = spark.read.text(path, recursiveFileLookup=True).select(F.col("value").alias("body"))
    root = J.parse(F.col("body"))
    day = F.date_format(J.string_value(J.field(root, "archive_date")).cast("date"), "yyyy/MM/dd")
    return lines.select(
        F.concat(F.lit("events/"), day, F.lit("/"), J.string_value(J.field(root, "batch_id")), F.lit(".json")).alias("object_key"),
        backed_up_at(F.col("body")).alias("last_modified"), "body")


def archive_as_batches(archive: DataFrame, first=None, last=None) -> DataFrame:
    """Archive objects shaped as batches: batch_id = object_key, received_at = backed_up_at.

    Arrival order is then (backed_up_at, object_key, position), as for live batches.
    """
    objs = in_date_range(archive, first, last)
    return objs.select(F.col("object_key").alias("batch_id"), F.lit(None).cast("bigint").alias("request_id"),
                       backed_up_at(F.col("body")).alias("received_at"), "body")


def archive_events_flat(archive: DataFrame) -> DataFrame:
    """One row per archived event: object_key, backed_up_at, pos, transaction_id, customer_id."""
    from meterworks.sources.batches import explode_events, with_schema_check
    ex = explode_events(with_schema_check(archive_as_batches(archive)))
    return ex.where(F.col("pos").isNotNull()).select(
        F.col("batch_id").alias("object_key"), F.col("received_at").alias("backed_up_at"), "pos",
        "transaction_id", "customer_id")
