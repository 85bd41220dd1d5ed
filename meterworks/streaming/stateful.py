"""The per-customer trailing-minute rate limit as a stateful stream operator.

It is a grouped ``applyInPandasWithState``: Spark partitions the stream by
key and keeps one small state row per key in its checkpointed state store; the
Python function sees one key's rows of one micro-batch, sorts them and counts
them together with the state. Event-time timeouts remove a key's state once it
can no longer change an answer, which bounds the state.
"""

from __future__ import annotations

import sys
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# The group function below runs in Python workers; ship them (and this module's
# helpers) by value so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_SECONDS = 60
#: Requests are decided in groups by time slot and by the hash of their customer.
SLOT_SECONDS = 3600
CUSTOMER_GROUPS = 8

RATE_OUT = ("request_id long, customer_id string, window_count int, rate_limit int, allowed boolean, "
            "remaining int, reset_in_seconds int")
RATE_STATE = "customers array<string>, seconds array<long>, counts array<long>"


def _rate_group(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    new = pd.concat(list(chunks), ignore_index=True)
    # The counts in the state come first, as undecided rows that stand for several requests.
    customers, seconds, counts = state.get if state.exists else ((), (), ())
    old = len(seconds)
    ms = new["requested_at"].to_numpy("datetime64[ms]").astype("int64")
    second = np.concatenate((np.array(seconds, "int64"), ms // 1000))
    weight = np.concatenate((np.array(counts, "int64"), np.ones(len(new), "int64")))
    names = np.empty(len(second), object)
    names[:old], names[old:] = customers, new["customer_id"].to_numpy(object)
    customer, _ = pd.factorize(names, use_na_sentinel=False)
    # Each customer's seconds get a range of their own, further apart than the window is long.
    place = customer.astype("int64") * (second.max() - second.min() + WINDOW_SECONDS) + second - second.min()
    first = np.full(old, -1)
    order = np.lexsort((np.concatenate((first, new["request_id"].to_numpy("int64"))), np.concatenate((first, ms)), place))
    place = place[order]
    so_far = np.concatenate(([0], np.cumsum(weight[order])))
    count = so_far[1:] - so_far[np.searchsorted(place, place - (WINDOW_SECONDS - 1))]
    starts = np.flatnonzero(np.diff(place, prepend=place[0] - 1))
    totals = np.add.reduceat(weight[order], starts)
    recent = second[order[starts]] > second.max() - WINDOW_SECONDS
    kept = order[starts[recent]]
    state.update(([None if pd.isna(c) else c for c in names[kept]], second[kept].tolist(), totals[recent].tolist()))
    state.setTimeoutTimestamp((int(key[0]) + 1) * SLOT_SECONDS * 1000)
    at = order[order >= old] - old
    n, decided = count[order >= old], new["decided"].to_numpy(bool)[at]
    n, at = n[decided], at[decided]
    limit = new["rate_limit"].to_numpy()[at].astype("int64")
    yield pd.DataFrame({
        "request_id": new["request_id"].to_numpy("int64")[at], "customer_id": names[old + at],
        "window_count": n.astype("int32"), "rate_limit": limit.astype("int32"), "allowed": n <= limit,
        "remaining": np.maximum(limit - n, 0).astype("int32"), "reset_in_seconds": np.int32(WINDOW_SECONDS)})


def rate_limit(counted: DataFrame) -> DataFrame:
    """Per-request trailing-minute decisions over a stream of counted requests in time order.

    Requests are dealt out by time slot and by groups of customers, so that one call decides many
    of them. The trailing minute of a request reaches at most into the slot before, so requests of
    a slot's last minute also count, undecided, in the next one. State is the counts of the last
    minute by customer and second, and expires with the slot."""
    second = F.unix_seconds("requested_at")
    slot = F.floor(second / SLOT_SECONDS).cast("long")
    own, following = F.struct(slot.alias("slot"), F.lit(True).alias("decided")), F.struct((slot + 1).alias("slot"), F.lit(False).alias("decided"))
    spills = F.pmod(second, F.lit(SLOT_SECONDS)) > SLOT_SECONDS - WINDOW_SECONDS
    dealt = (counted.select("request_id", "customer_id", "requested_at", "rate_limit")
             .withWatermark("requested_at", "1 minute")
             .withColumn("_to", F.explode(F.when(spills, F.array(own, following)).otherwise(F.array(own))))
             .withColumn("customers", F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_GROUPS))))
    return (dealt.select("request_id", "customer_id", "requested_at", "rate_limit", "_to.slot", "customers", "_to.decided")
            .groupBy("slot", "customers")
            .applyInPandasWithState(_rate_group, RATE_OUT, RATE_STATE, "append", GroupStateTimeout.EventTimeTimeout))
