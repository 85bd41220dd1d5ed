"""Removing passages that repeat across texts, found as runs of consecutive sentences."""

from __future__ import annotations

import re
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.texts import id_of, identity, packed, per_text, place
from meterworks.session import cut_lineage

#: Sentences in a run and words that it must have; so many words are a run of any number of
#: sentences.
RUN, LEAST_WORDS, ENOUGH_WORDS = 3, 10, 24
#: Words after which a long sentence is cut, and neighbouring places of which one is cut.
LONGEST, WINDOW = 16, 8
LENGTHS = 1 << 12
#: Characters of scripts without spaces between words: each counts as a word.
_UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{_UNSPACED}][^\w\s。！？]*[。！？]*|[^\s{_UNSPACED}。！？]+[。！？]*|[。！？]+")
_ENDS = re.compile(r"[.!?][ \t\r\f\v]+|\n\s*")
_ENDS_UNSPACED = re.compile(rf"[。！？]+\s*|{_ENDS.pattern}")
_ANY_UNSPACED = re.compile(f"[{_UNSPACED}。！？]")


def cuts(found: list[str], borders: np.ndarray) -> np.ndarray:
    """Where to cut long sentences, as indexes of words; ``borders`` are those of all
    sentences, from 0 on. Of each few neighbouring places, the one whose two words have the
    smallest hash is cut, so equal words are cut alike whatever comes before them."""
    if len(found) <= LONGEST or np.diff(borders).max() <= LONGEST:
        return borders[:0]
    hashes = np.fromiter(map(crc32, "\n".join(found).encode().split(b"\n")), np.uint64, len(found))
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    sizes = np.diff(borders)
    sentence = np.repeat(np.where(sizes > LONGEST, np.arange(len(sizes)), -1), sizes)
    begins = np.flatnonzero((sentence[:-WINDOW] == sentence[WINDOW:]) & (sentence[WINDOW:] >= 0))
    windows = sliding_window_view(pairs, WINDOW)[begins]
    least = windows.argmin(axis=1)
    alone = least == WINDOW - 1 - windows[:, ::-1].argmin(axis=1)
    return (begins + least + 1)[alone]


def _parts(text: str) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Where sentences and the parts of long ones begin, as indexes of words, and the end of
    the last; which of these are sentence borders; and the words."""
    found, borders, start = [], [0], 0
    spaced = text.isascii() or not _ANY_UNSPACED.search(text)
    ends, words = (_ENDS, str.split) if spaced else (_ENDS_UNSPACED, _WORD.findall)
    for end in [*(x.end() for x in ends.finditer(text)), len(text)]:
        found += words(text[start:end])
        borders.append(len(found))
        start = end
    kind = np.zeros(len(found) + 1, np.int8)  # of each place between words
    kind[borders] = 2
    places = np.flatnonzero(kind)
    kind[cuts(found, places)] |= 1
    places = np.flatnonzero(kind)
    wide = np.flatnonzero(np.diff(places) > LONGEST)  # where the same words only repeat
    for start, end in zip(places[wide], places[wide + 1]):
        kind[start:end:LONGEST] |= 1
    places = np.flatnonzero(kind)
    return places, kind[places] > 1, found


def _split(text: str, places: np.ndarray) -> list[str]:
    begins = [x.start() for x in _WORD.finditer(text)]
    return [text[a:b] for a, b in pairwise([0, *(begins[i] for i in places[1:-1].tolist()), len(text)])]


def sentences(text: str) -> list[str]:
    """The sentences of a text with all that follows them, long ones in parts; joined, they
    are the text."""
    return _split(text, _parts(text)[0])


def _ends_of_runs(places: np.ndarray, full: np.ndarray) -> np.ndarray:
    """For each part, where the shortest run from there ends; beyond the last part if the
    text is too short."""
    n_full = np.cumsum(full)
    reach = lambda total, more: np.searchsorted(total, total[:-1] + more)
    return np.minimum(np.maximum(reach(n_full, RUN), reach(places, LEAST_WORDS)), reach(places, ENOUGH_WORDS))


def runs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Start and 128-bit hash, as two integers, of each run of sentences, and the number of
    sentences. White space doesn't count."""
    places, full, found = _parts(text)
    ends = _ends_of_runs(places, full)
    starts = np.flatnonzero(ends < len(places))
    hashes = b"".join([xxhash.xxh3_128_digest(" ".join(found[i:j]).encode()) for i, j in zip(places[starts].tolist(), places[ends[starts]].tolist())])
    both = np.frombuffer(hashes, "<i8").reshape(-1, 2)
    return starts.astype(np.int32), both[:, 0], both[:, 1], len(places) - 1


def without(text: str, starts: np.ndarray) -> tuple[str, int]:
    """A text without the runs that begin at ``starts``, and how many sentences they have."""
    places, full, _ = _parts(text)
    ends = _ends_of_runs(places, full)
    gone = {k for i in map(int, starts) for k in range(i, int(ends[i]))}
    return "".join(part for i, part in enumerate(_split(text, places)) if i not in gone), len(gone)


def drop_repeated_passages(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(row, text, n_sentences, n_removed, repeats_of)`` for each row of ``df``, which is
    packed into ``row``.

    A run of sentences that occurs several times, in one text or in many, stays where it is
    first, by id, text and position; elsewhere all its sentences are removed. ``repeats_of`` lists
    the ids of the texts that keep them. Ids are integers; rows without one come last. A
    null text is empty. Rows that repeat id and text are one text: all are treated alike.
    """
    def marked(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The runs, and before them an entry with the number of sentences. It takes the place
        of a hash; the length beside it keeps texts with equal numbers apart."""
        starts, high, low, n = runs(text)
        return np.append(np.int32(-1), starts), np.append(n, high), np.append(len(text) % LENGTHS, low)

    found = df.select(F.col(id).alias("id"), identity(id, text).alias("own"),
                      per_text("starts array<int>, high array<long>, low array<long>", lambda: marked)(F.col(text)).alias("r"))
    spans = found.select("id", "own", F.explode(F.arrays_zip("r.starts", "r.high", "r.low")).alias("s")).select(
        "own", "s.starts", "s.high", "s.low", place(F.col("id"), F.col("own"), F.col("s.starts")).alias("place"))
    repeated = cut_lineage(spans.groupBy("high", "low").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
                          .where((F.col("n") > 1) | F.col("low").between(0, LENGTHS - 1)).drop("n"))
    whole = F.col("starts") < 0
    later = (spans.join(repeated, ["high", "low"]).where(whole | (F.col("place") != F.col("first")))
             .groupBy("own").agg(F.collect_set(F.when(~whole, F.col("starts"))).alias("starts"), F.max(F.when(whole, F.col("high"))).cast("int").alias("n_sentences"),
                                 F.sort_array(F.collect_set(F.when(~whole, id_of("first")))).alias("repeats_of")))

    def cleaned(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [without(t, s) if isinstance(t, str) else (None, 0) for t, s in zip(texts, starts)]
        return pd.DataFrame(rows, columns=["text", "n_removed"])

    clean = F.pandas_udf(cleaned, "text string, n_removed int")
    rows = df.select(packed(df).alias("row"), F.coalesce(text, F.lit("")).alias("whole"), identity(id, text).alias("own")).join(later, "own")
    changed = F.when(F.size("starts") > 0, F.col("whole"))  # only these travel to Python
    return rows.select("row", "whole", clean(changed, "starts").alias("c"), "n_sentences", "repeats_of").select(
        "row", F.coalesce("c.text", "whole").alias("text"), "n_sentences", "c.n_removed", F.when(F.size("repeats_of") > 0, F.col("repeats_of")).alias("repeats_of"))
