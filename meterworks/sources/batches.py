"""Raw batch bodies (``{"events": [...]}``) to event rows, and the envelope schema check.

A body is parsed once into VARIANT, which keeps each value's JSON type, so
"a string", "an integer number" and "an object of scalars" are checked with
built-in expressions. The schema check runs per batch row with array
higher-order functions: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions import json as J
from meterworks.functions.text import utf16_length

MAX_EVENTS = 1000
MAX_ID_LENGTH = 255
MAX_TYPE_LENGTH = 100
_ORDERED = "struct<events: array<struct<properties: string>>>"


def _event_ok(e: Column) -> Column:
    """Envelope rules for one element of the events list."""
    tid, cid, et = J.field(e, "transaction_id"), J.field(e, "customer_id"), J.field(e, "event_type")
    ts, props = J.field(e, "timestamp"), J.field(e, "properties")

    def bounded_string(x, hi):
        return F.exists(F.array(utf16_length(J.string_value(x))), lambda n: (n >= 1) & (n <= hi))

    scalars = F.forall(F.map_values(J.as_map(props)), lambda x: J.is_scalar(x))
    ok = (J.is_object(e) & bounded_string(tid, MAX_ID_LENGTH) & bounded_string(cid, MAX_ID_LENGTH)
          & bounded_string(et, MAX_TYPE_LENGTH) & J.is_number(ts)
          & (F.try_variant_get(ts, "$", "double") >= 0) & J.is_object(props) & scalars)
    return F.coalesce(ok, F.lit(False))


def with_schema_check(batches: DataFrame) -> DataFrame:
    """Adds ``_events`` (array<variant>), ``readable``, ``event_count``, ``schema_ok`` and
    ``problem`` (unreadable, empty, too_many, bad_event; null when ok) to each batch row."""
    # Null unless the body is an object with a list. Asking for the type of either instead
    # would go through the whole body each time.
    events = J.field(J.parse(F.col("body")), "events").try_cast("array<variant>")
    staged = batches.select("*", events.alias("_events")).select("*", F.col("_events").isNotNull().alias("readable"))
    n = F.size("_events")
    problem = (F.when(~F.col("readable"), F.lit("unreadable"))
               .when(n == 0, F.lit("empty"))
               .when(n > MAX_EVENTS, F.lit("too_many"))
               .when(~F.forall("_events", _event_ok), F.lit("bad_event")))
    return staged.select("*", F.when(F.col("readable"), n).cast("int").alias("event_count"),
                         problem.isNull().alias("schema_ok"), problem.alias("problem"))


def check_batch_schema(batches: DataFrame) -> DataFrame:
    """One row per batch: event_count, schema_ok and the first problem found."""
    return with_schema_check(batches).select("batch_id", "event_count", "schema_ok", "problem")


def _milliseconds(v: Column) -> Column:
    """A JSON number as whole epoch milliseconds: a fraction is dropped, and a number too
    large for the type becomes one that is far in the future."""
    whole = F.when(J.is_integer(v), F.try_variant_get(v, "$", "bigint"))
    other = F.greatest(F.least(F.try_variant_get(v, "$", "double"), F.lit(9e18)), F.lit(-9e18)).cast("bigint")
    return F.when(J.is_number(v), F.coalesce(whole, other))


def explode_events(checked: DataFrame) -> DataFrame:
    """One row per element of each checked batch's list (position from 0); an unreadable
    or empty batch gives one row with a null position.

    Fields of the wrong JSON type are null. ``properties`` keeps the object's own
    key order (needed to report the first over-long key). Only per-element values
    are exploded: the body and the parsed list stay on the batch row, so a batch
    of n events costs O(n), not O(n^2).
    """
    ordered = F.transform(F.from_json(F.col("body"), _ORDERED)["events"], lambda x: x["properties"])
    ordered = F.coalesce(ordered, F.array_repeat(F.lit(None).cast("string"), F.size("_events")))
    batch_cols = [c for c in checked.columns if c not in ("_events", "body")]
    staged = checked.select(*batch_cols, F.posexplode_outer(F.arrays_zip(
        F.col("_events").alias("e"), ordered.alias("o"))).alias("pos", "_z"))
    e = F.col("_z.e")
    props = J.field(e, "properties")
    return staged.select(
        *batch_cols,
        F.col("pos").cast("int").alias("pos"),
        J.string_value(J.field(e, "transaction_id")).alias("transaction_id"),
        J.string_value(J.field(e, "customer_id")).alias("customer_id"),
        J.string_value(J.field(e, "event_type")).alias("event_type"),
        _milliseconds(J.field(e, "timestamp")).alias("timestamp"),
        F.when(J.is_object(props), F.coalesce(F.col("_z.o"), F.to_json(props))).alias("properties"),
        props.alias("_props"))


def single_events(batches: DataFrame) -> DataFrame:
    """Each listed event as the body of a batch of its own: ``(batch_id, received_at, pos, body)``.

    The text of an event is kept as sent, with its keys in order."""
    texts = F.from_json(F.col("body"), "struct<events: array<string>>")["events"]
    texts = F.coalesce(texts, F.array_repeat(F.lit(None).cast("string"), F.size("_events")))
    each = with_schema_check(batches).where("event_count > 0").select("batch_id", "received_at", F.posexplode(F.arrays_zip(
        F.col("_events").alias("e"), texts.alias("text"))).alias("pos", "z"))
    text = F.when(J.is_object(F.col("z.e")), F.col("z.text"))
    return each.select("batch_id", "received_at", F.col("pos").cast("int").alias("pos"), F.concat(
        F.lit('{"events":['), F.coalesce(text, F.to_json("z.e"), F.lit("null")), F.lit("]}")).alias("body"))


def listed_customers(checked: DataFrame) -> DataFrame:
    """(batch_id, customer_id) for every listed event whose customer_id is a string.

    Reads only the already-parsed list (no second parse of the body)."""
    ids = F.transform("_events", lambda e: J.string_value(J.field(e, "customer_id")))
    return checked.select("batch_id", F.explode(ids).alias("customer_id")).where(F.col("customer_id").isNotNull())


READ_COLUMNS = ["batch_id", "received_at", "pos", "readable", "transaction_id", "customer_id", "event_type",
                "timestamp", "properties"]


def read_event_batches(batches: DataFrame) -> DataFrame:
    """Raw bodies to one row per listed event, keeping batch id, arrival time and position."""
    return explode_events(with_schema_check(batches)).select(*READ_COLUMNS)
