"""Quality rules whose thresholds are set by the risk of rejecting good texts.

Every text gets a severity between 0 and 1. Texts that people labelled good show how many
good ones a cutoff would reject. A cutoff is used only if an exact binomial test says that
its rate of false rejections is limited; there is one for each stratum, such as a language,
and the tests of all strata together are wrong with a limited probability.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.texts import packed, per_text

WINDOW = 8
SYMBOLS = "#*$%&|<>"
SPACING = " \t\n\v\f\r"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Severities are compared in steps of 1 / STEPS.
STEPS = 100
#: The largest rate of good texts that a stratum's cutoff may reject, and the probability
#: that the cutoff of any stratum exceeds it.
RISK, ERROR = 0.01, 0.05

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that the text has more than once."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    alike = np.flatnonzero(times[which] > 1)
    if not len(alike):
        return 0
    found = [tuple(words[i:i + window]) for i in alike]  # equal hashes: compare the words
    times_found = Counter(found)
    starts = np.zeros(len(words) + 1, np.int64)
    for i, run in zip(alike, found):
        if times_found[run] > 1:
            starts[i] += 1
            starts[i + window] -= 1
    return int(np.count_nonzero(np.cumsum(starts)))


def counts_of(text: str) -> tuple[int, ...]:
    """The values of :data:`COUNTS` for one text."""
    data = text.encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    return (len(words), len(text) - sum(map(text.count, SPACING)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), len(data) - len(data.translate(None, CAPITALS)))


def with_counts(df: DataFrame, id: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """``(id, stratum, row)`` and :data:`COUNTS` of whole texts (null: none) for each row of
    ``df``, which is packed into ``row``."""
    counts = per_text(COUNTS, lambda: counts_of)(F.col(text))
    rows = df.select(F.col(id).alias("id"), F.col(stratum).alias("stratum"), packed(df).alias("row"), counts.alias("counts"))
    return rows.select("id", "stratum", "row", "counts.*")


def base_failed() -> Column:
    """Under 20 words, or over 30 % of the words in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def severity() -> Column:
    """The largest of four shares, in whole steps: repeated words, repeated lines, capitals,
    and symbols, of which one in ten characters is as bad as can be."""
    def share(part: str, whole: str, times: int = 1) -> Column:
        return F.coalesce(F.try_divide(F.col(part) * times, F.col(whole)), F.lit(0.0))

    worst = F.greatest(share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines"),
                       share("n_capitals", "word_chars"), share("n_symbols", "word_chars", 10))
    return F.floor(F.least(worst, F.lit(1.0)) * STEPS).cast("int")


def chance_of_at_most(k: int, n: int, rate: float) -> float:
    """The exact binomial probability of at most ``k`` hits in ``n`` trials."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(rate) + (n - i) * math.log1p(-rate) for i in range(k + 1)]
    most = max(logs)
    return min(1.0, math.exp(most) * math.fsum(math.exp(x - most) for x in logs))


def cutoff(severities: dict[int, int], risk: float, error: float) -> int | None:
    """The lowest severity that may be rejected, given how many good texts have each. None if
    no cutoff is safe. Cutoffs are tested from the top down to the first that fails, so
    testing several of them needs no correction."""
    n, rejected, safe = sum(severities.values()), 0, None
    for level in range(STEPS, 0, -1):
        rejected += severities.get(level, 0)
        if rejected > risk * n or chance_of_at_most(rejected, n, risk) > error:
            break
        safe = level
    return safe


def cutoffs(good: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``(stratum, cutoff)`` from good texts ``(stratum, severity)``. The allowed error is
    divided among the strata (Bonferroni)."""
    levels = good.groupBy("stratum", "severity").count()
    strata = max(1, good.select("stratum").distinct().count())

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        found = cutoff(dict(zip(rows["severity"], rows["count"])), risk, error / strata)
        return pd.DataFrame({"stratum": rows["stratum"].iloc[:1], "cutoff": pd.array([found], "Int32")})

    return levels.groupBy("stratum").applyInPandas(choose, f"stratum {good.schema['stratum'].dataType.simpleString()}, cutoff int")


def judged(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """Texts with counts, with ``base_failed``, ``severity`` and ``kept``. A text of a
    stratum without a safe cutoff only has to pass the base rules."""
    rows = counted.withColumns({"base_failed": base_failed(), "severity": severity()})
    rows = rows.join(limits, rows.stratum.eqNullSafe(limits.stratum), "left").drop(limits.stratum)
    too_bad = F.coalesce(F.col("severity") >= F.col("cutoff"), F.lit(False))
    return rows.withColumn("kept", ~F.col("base_failed") & ~too_bad)


def good_texts(counted: DataFrame, labels: DataFrame, id: str = "doc_id") -> DataFrame:
    """The holdout: ``(stratum, severity)`` of texts that labels ``(<id>, quality)`` call good
    and the base rules pass. Labels without an id or a quality count for nothing."""
    good = labels.where("quality = 1").select(F.col(id).alias("id")).distinct()
    return counted.where(~base_failed()).select("id", "stratum", severity().alias("severity")).join(good, "id").drop("id")
