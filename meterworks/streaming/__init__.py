"""Structured Streaming jobs: continuous ingestion, deduplication with bounded state,
per-request rate limiting and authorisation, hourly usage with late data,
month-to-date charges and per-day volume alerts.

Each job takes a streaming DataFrame (any file, Kafka or table source with the
stored schema), writes to sinks under a folder, keeps its progress and state in
a checkpoint folder, and can be stopped and restarted from that checkpoint.
``run`` drives a query to the end of the currently available input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def read_files(spark: SparkSession, path: str, schema, files_per_trigger: int = 1, fmt: str = "parquet") -> DataFrame:
    """A file stream with a fixed schema; ``files_per_trigger`` bounds each micro-batch
    (back-pressure)."""
    return (spark.readStream.format(fmt).schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger).load(path))


def upsert_log(batch: DataFrame, batch_id: int, path: str, *partitions: str) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>``, replacing that folder on a retry."""
    batch.write.mode("overwrite").partitionBy(*partitions).parquet(f"{path}/batch_id={batch_id}")


def latest_per_key(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Final value per key of an update log written by :func:`upsert_log`."""
    from pyspark.sql import functions as F
    log = spark.read.parquet(path)
    rest = [c for c in columns if c not in keys]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in rest])
