"""Small in-test tables with the stored schemas."""

import datetime as dt
import json

from meterworks.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def ms(t: dt.datetime) -> int:
    return int(t.timestamp() * 1000)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def default_catalog(spark):
    return frame(spark, "metric_catalog", [
        (1, "api_calls", "API Calls", "api_request", "COUNT", None, "calls", None),
        (2, "bandwidth", "Bandwidth", "api_request", "SUM", "bytes", "bytes", None),
        (3, "storage_peak", "Peak Storage", "storage", "MAX", "gb_stored", "GB", None),
        (4, "compute_time", "Compute Time", "compute", "SUM", "cpu_ms", "ms", None),
    ])


def event(tid, customer, etype, when, props, ingested=None):
    return (tid, customer, etype, when, json.dumps(props), ingested or when)
