"""Session settings and the scratch locations jobs write to."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC day arithmetic and adaptive execution
#: (runtime coalescing of shuffle partitions and splitting of skewed joins).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # A key that JSON text repeats keeps its last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS`; all dates and hours in this library are UTC."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set to shared storage, or this raises an error. Only a
    local session, whose tasks share this machine's disk, gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master", "")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="meterworks-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/meterworks/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where a plan reads a table it is about to append to, where several
    outputs derive from one expensive intermediate, or where an iterative plan
    would otherwise grow its lineage without bound. The data lives in shared
    storage, so it survives executor loss, and it is computed exactly once
    (``Dataset.checkpoint`` would run the plan twice).
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/meterworks/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
