"""Schemas of the stored tables and a reader that always applies them.

Nothing is inferred: every read names its schema, so a file with a drifted
type fails loudly instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterworks.session import prepare

_TIER = T.StructType([
    T.StructField("up_to", T.DecimalType(24, 6)),
    T.StructField("unit_price", T.DecimalType(13, 8)),
])

SCHEMAS: dict[str, T.StructType] = {
    "usage_events": T.StructType([
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("properties", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "event_batches": T.StructType([
        T.StructField("batch_id", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    "api_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("key_hash", T.StringType()),
        T.StructField("query_customer_id", T.StringType()),
        T.StructField("body_customer_id", T.StringType()),
        T.StructField("batch_id", T.StringType()),
    ]),
    "api_key_changes": T.StructType([
        T.StructField("key_hash", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("rate_limit", T.IntegerType()),
    ]),
    "billing_periods": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("period_start", T.TimestampType()),
        T.StructField("period_end", T.TimestampType()),
    ]),
    "metric_catalog": T.StructType([
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("aggregation", T.StringType()),
        T.StructField("property", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("description", T.StringType()),
    ]),
    "pricing_rules": T.StructType([
        T.StructField("metric_code", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("unit_price", T.DecimalType(13, 8)),
        T.StructField("tiers", T.ArrayType(_TIER)),
    ]),
    "baseline_versions": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("vector", T.ArrayType(T.DoubleType())),
        T.StructField("avg_volume", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "invoice_ledger": T.StructType([
        T.StructField("idempotency_key", T.StringType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("period_start", T.TimestampType()),
        T.StructField("period_end", T.TimestampType()),
        T.StructField("billed_at", T.TimestampType()),
        T.StructField("mode", T.StringType()),
    ]),
    "billed_invoices": T.StructType([
        T.StructField("invoice_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("period_start", T.TimestampType()),
        T.StructField("period_end", T.TimestampType()),
        T.StructField("billed_at", T.TimestampType()),
        T.StructField("total_amount_cents", T.LongType()),
    ]),
    "event_archive": T.StructType([
        T.StructField("object_key", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Parquet folder as a DataFrame, or None when nothing was written there yet.

    Only a missing folder, or one without data files, counts as nothing."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
