"""Near-duplicate texts by SimHash fingerprints.

Texts are linked when their 64-bit fingerprints differ in few bits. Few differing bits
leave most of the eight bytes equal, so fingerprints are looked up in an inverted index
over byte positions, and pairs that share enough positional bytes are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.components import components
from meterworks.llm.texts import identity, packed, words
from meterworks.session import cut_lineage

BYTES = 8
#: Members of one list of the index that are compared in one go; longer lists are dealt
#: out as pairs of blocks.
BLOCK = 4096


def fingerprint_of(text: str, shingle: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit integer (no words: 0)."""
    found = words(text)
    for i in range(len(found)):
        found[i] = found[i].lower()  # of bytes: A-Z only
    if not found:
        return 0
    spans = zip(*(found[i:] for i in range(shingle))) if len(found) > shingle else [found]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in spans], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Fingerprints of whole texts: a bit is 1 if it is set in over half of the hashes of
    the text's word shingles, repeats included. Null counts as the empty text."""
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint_of(x, shingle) if isinstance(x, str) else 0 for x in batch], dtype="int64")

    return F.pandas_udf(apply, "long")(text)


def near(point: np.uint64, others: np.ndarray, max_distance: int) -> np.ndarray:
    """Which of ``others`` differ from ``point`` in at most ``max_distance`` bits. First
    counts differing bytes, of which there can't be more than differing bits."""
    bits = others ^ point
    marks = bits | (bits >> np.uint64(4))
    marks |= marks >> np.uint64(2)
    marks |= marks >> np.uint64(1)
    enough = np.flatnonzero(np.bitwise_count(marks & np.uint64(0x0101010101010101)) <= max_distance)
    found = np.zeros(len(others), bool)
    found[enough[np.bitwise_count(bits[enough]) <= max_distance]] = True
    return found


def links(points: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """As many links as join all that is linked among ``points``, each to the first point of
    its group. Every point is compared with those that no group has yet."""
    rest, found = np.unique(np.asarray(points, "int64")).view(np.uint64), []
    while len(rest) > 1:
        root, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            close = near(queue.pop(), rest, max_distance)
            if close.any():
                queue.extend(rest[close])
                found += [(int(root.view(np.int64)), int(x)) for x in rest[close].view(np.int64)]
                rest = rest[~close]
    return found


def _index(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """``(place, value, f)``: the inverted index over byte positions. Of the positions that
    a linked pair shares, one half of the eight holds at least half, so each entry takes
    that many bytes of one half together; single bytes would make lists far too long."""
    shared = BYTES - max_distance
    together = -(-shared // 2)
    half = BYTES // 2
    masks = []
    for first in (0, half):
        for places in combinations(range(first, first + half), together):
            mask = sum(0xFF << (8 * p) for p in places)
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
    entries = F.array(*[F.struct(F.lit(i).alias("place"), F.col("f").bitwiseAND(F.lit(m).cast("long")).alias("value")) for i, m in enumerate(masks)])
    return fingerprints.select("f", F.explode(entries).alias("e")).select("e.place", "e.value", "f")


def linked(fingerprints: DataFrame, max_distance: int = 3, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints ``f`` within ``max_distance``
    bits of each other, directly or through others. Not every such pair is listed: a group
    of n fingerprints in one list of the index gives n - 1 links."""
    index = _index(fingerprints, max_distance)
    lists = index.groupBy("place", "value").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("f"), F.col("blocks"))
    with_others = F.transform(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: (i != F.col("own")) | (F.col("blocks") == 1)),
                              lambda i: F.struct(F.least(i, "own").alias("low"), F.greatest(i, "own").alias("high")))
    dealt = (index.join(lists, ["place", "value"]).withColumn("own", own)
             .select("place", "value", "f", F.explode(with_others).alias("pair")))
    groups = dealt.groupBy("place", "value", "pair").agg(F.collect_list("f").alias("points"))

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"a": a, "b": b} for a, b in links(x, max_distance)] for x in batch], dtype=object)

    pairs = F.pandas_udf(apply, "array<struct<a:long,b:long>>")("points")
    return groups.select(F.explode(pairs).alias("pair")).select("pair.a", "pair.b")


def _groups(df: DataFrame, id: str, text: str, shingle: int, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """``(id, own, f)`` for each row, and ``(f, component_id, stays)`` for each fingerprint,
    where ``stays`` is the :func:`~meterworks.llm.texts.identity` of one row of its group."""
    prints = cut_lineage(df.select(F.col(id).alias("id"), identity(id, text).alias("own"), fingerprint(F.col(text), shingle).alias("f")))
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "own"))
    classes = prints.groupBy("f").agg(first.alias("first"))
    members = components(linked(prints.select("f").distinct(), max_distance))
    labelled = (classes.join(members, classes.f == members.node, "left")
                .select("f", "first", F.coalesce("component", "f").alias("component")))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return prints, labelled.drop("first").join(smallest, "component").select(
        "f", F.col("first.id").alias("component_id"), F.col("first.own").alias("stays"))


def near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``(<id>, fingerprint, component_id)``, one row for each row of ``df``.

    ``fingerprint`` has 16 lowercase hex digits. ``component_id`` is the smallest id among
    all texts that can be reached over links of at most ``max_distance`` differing bits.
    Equal fingerprints are gathered first, so copies cost one entry. Texts without words
    have fingerprint zero and are linked like any others. Rows without an id get their
    group's smallest id, or null if no row of the group has one. Repeated rows stay.
    """
    prints, groups = _groups(df, id, text, shingle, max_distance)
    return prints.join(groups, "f").select(
        F.col("id").alias(id), F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``df`` with one row of each group of near-duplicates, the one with the smallest id.
    Rows without an id come last, in an order given by their text. Only rows that repeat both
    id and text stay together."""
    _, groups = _groups(df, id, text, shingle, max_distance)
    rows = df.select(packed(df).alias("row"), identity(id, text).alias("stays"))
    return rows.join(groups.select("stays").distinct(), "stays", "left_semi").select("row.*")
