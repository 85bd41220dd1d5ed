"""A table of hourly usage that is kept up to date, so that billing reads most events only once."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators import usage as U
from meterworks.operators.catalog import MetricCatalog
from meterworks.plans.usage import catalog_of
from meterworks.session import cut_lineage, scratch_dir
from meterworks.sources.tables import Tables, read_if_exists


def _folder(workspace: str, catalog: MetricCatalog) -> str:
    """Hours are kept apart by what their metrics measure; a changed catalog starts anew."""
    measured = sorted((m.code, m.event_type, m.aggregation, m.property or "") for m in catalog.metrics)
    return f"{workspace}/hourly_usage/catalog-{hashlib.sha256(repr(measured).encode()).hexdigest()[:16]}"


def hourly_values(events: DataFrame, catalog: MetricCatalog, workspace: str) -> DataFrame:
    """The :func:`~meterworks.operators.usage.usage_by_hour` of stored events, after adding what is new.

    Events are metered by the UTC date they were stored on. A date is metered again if the
    number or the times of its events have changed since, which takes a scan of the two time
    columns to find out; stored events are never edited in place. Each refresh writes a part
    of its own and lists its dates at the end, so a stopped refresh leaves nothing that counts.
    """
    spark, folder = events.sparkSession, _folder(workspace, catalog)
    stored_on = F.to_date("ingested_at")

    def total(column: str):
        return F.sum(F.unix_micros(column).cast("decimal(38,0)")).cast("string")

    state = F.concat_ws("/", F.count(F.lit(1)).cast("string"), total("timestamp"), total("ingested_at"))
    now = cut_lineage(events.groupBy(stored_on.alias("stored_on")).agg(state.alias("state")))
    done = read_if_exists(spark, f"{folder}/done")
    new = now if done is None else now.join(done, ["stored_on", "state"], "left_anti")
    dates = [r.stored_on for r in new.collect()]
    if dates or done is None:
        part = f"part=p{uuid.uuid4().hex}"
        rows = U.events_on(events, dates, "ingested_at").withColumn("stored_on", stored_on)
        U.usage_by_hour(rows, catalog, "stored_on").write.parquet(f"{folder}/values/{part}")
        now.where(F.col("stored_on").isin(dates)).coalesce(1).write.parquet(f"{folder}/done/{part}")
    current = (spark.read.parquet(f"{folder}/done").join(now, ["stored_on", "state"], "left_semi")
               .groupBy("stored_on").agg(F.max("part").alias("part")))
    values = spark.read.parquet(f"{folder}/values").join(cut_lineage(current), ["part", "stored_on"], "left_semi")
    return values.drop("part", "stored_on")


def usage_from_hours(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """Every catalog metric for each billing period, as ``usage_for_periods`` gives it, from the
    hourly usage table in ``workspace``; events are read for partial hours only."""
    t = Tables(spark, folder)
    catalog = catalog_of(t)
    hours = hourly_values(t.usage_events, catalog, workspace or scratch_dir(spark, "hours"))
    return U.usage_from_hours(hours, t.usage_events, t.billing_periods, catalog).drop("ordinal")
