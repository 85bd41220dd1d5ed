"""Hard negatives for training embeddings: rows of another label that are nearly as close to
an anchor as a row of its own.

All rows are compared with all anchors in blocks. Spark's tasks hold the rows; each reads the
anchors block by block from the table that they are written to, so neither side has to fit a
task. Scores are exact integers (:mod:`~meterworks.llm.residues`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import parquet
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.llm.residues import ResidueSystem
from meterworks.llm.storage import open_at
from meterworks.session import cut_lineage

#: Vector entries that a task holds at once, rows that it multiplies at once, and anchors in a block.
ENTRIES, ROWS, ANCHORS = 1 << 24, 1 << 13, 256
#: Pairs of rows and anchors for a task.
PAIRS = 1 << 32
_WINDOWS = "array<struct<high:long,low:long>>"
_MOST, _LEAST = (1 << 63) - 1, -(1 << 63)


def _first(group: np.ndarray, score: np.ndarray, id: np.ndarray, k: int) -> np.ndarray:
    """Where the first ``k`` of each group are, by falling score and then id."""
    order = np.lexsort((id, -score, group))
    sorted_group = group[order]
    start = np.searchsorted(sorted_group, sorted_group)
    return order[np.arange(len(order)) - start < k]


def _gathered(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors, of as many rows at once as :data:`ENTRIES` allows."""
    held, entries = [], 0
    for batch in batches:
        if len(batch):
            held.append((batch["id"].to_numpy(), batch["label"].to_numpy(), np.stack(batch["vector"].to_numpy())))
            entries += held[-1][2].size
        if entries >= ENTRIES:
            yield tuple(map(np.concatenate, zip(*held)))
            held, entries = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


class _Search:
    """Finds the ``k`` rows with the highest scores in each window of scores of each anchor."""

    def __init__(self, anchor_files: list[str], system: ResidueSystem, scale: int, k: int, same_label: bool):
        self.files, self.system, self.scale, self.k, self.same_label = anchor_files, system, scale, k, same_label

    def _split(self, vectors: np.ndarray) -> list[np.ndarray]:
        return self.system.split(np.floor(vectors.astype(np.float64) * self.scale))

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _gathered(batches):
            for file in self.files:
                with open_at(file) as opened:
                    for anchors in parquet.ParquetFile(opened).iter_batches(ANCHORS):
                        yield self._found(anchors.to_pandas(), *rows)

    def _found(self, anchors: pd.DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
        own, own_label = anchors["id"].to_numpy()[:, None], anchors["label"].to_numpy()[:, None]
        parts = self._split(np.stack(anchors["vector"].to_numpy()))
        width = max(map(len, anchors["windows"]))
        high, low = np.full((width, len(anchors)), _LEAST), np.full((width, len(anchors)), _MOST)
        for i, windows in enumerate(anchors["windows"]):
            for w, window in enumerate(windows):
                high[w, i], low[w, i] = window["high"], window["low"]
        best = [np.empty(0, np.int64)] * 3  # window and anchor as one number, score, id
        if self.same_label:
            wanted = np.isin(labels, own_label)
            ids, labels, vectors = ids[wanted], labels[wanted], vectors[wanted]
        for start in range(0, len(ids), ROWS):
            cut = slice(start, start + ROWS)
            scores = self.system.product(parts, self._split(vectors[cut]))
            allowed = ((own_label == labels[cut]) == self.same_label) & (own != ids[cut])
            for w in range(width):
                anchor, row = np.nonzero(allowed & (scores >= low[w][:, None]) & (scores <= high[w][:, None]))
                if not len(anchor):
                    continue
                new = (anchor + w * len(anchors), scores[anchor, row], ids[cut][row])
                merged = [np.concatenate(both) for both in zip(best, new)]
                best = [x[_first(*merged, self.k)] for x in merged]
            full, worst = self._worst(best)
            low.reshape(-1)[full] = worst  # no lower score can be among the first k any more
        group, score, id = best
        return pd.DataFrame({"anchor": own[group % len(anchors), 0], "high": high.reshape(-1)[group], "id": id, "score": score})

    def _worst(self, best: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The groups that have ``k`` rows, and the lowest score of each."""
        group, size = np.unique(best[0], return_counts=True)
        last = np.cumsum(size) - 1  # groups and, in them, falling scores are in order
        return group[size == self.k], best[1][last[size == self.k]]


def _closest(rows: DataFrame, anchors: DataFrame, search) -> DataFrame:
    """``(anchor, high, id, score, rank)``: the first rows in each window of each anchor.

    The anchors are compared with each other first. What that finds raises the lower ends of
    the windows, so the pass over all rows returns few rows that others beat later."""
    def ranked(rows: DataFrame, anchors: DataFrame) -> DataFrame:
        task = search(anchors.inputFiles())
        found = rows.select("id", "label", "vector").mapInPandas(task, "anchor long, high long, id long, score long")
        order = Window.partitionBy("anchor", "high").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= task.k)

    k = search([]).k
    worst = ranked(anchors, anchors).where(F.col("rank") == k).groupBy(F.col("anchor").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("high", "score"))).alias("worst"))
    raised = F.transform("windows", lambda w: F.struct(
        w["high"].alias("high"), F.greatest(w["low"], F.try_element_at("worst", w["high"])).alias("low")))
    return ranked(rows, cut_lineage(anchors.join(worst, "id", "left").select("id", "label", "vector", raised.alias("windows"))))


def mine(df: DataFrame, anchors: Column | str, id: str = "vec_id", vector: str = "embedding", label: str = "label",
         positives: int = 5, negatives: int = 5, least: int = 80, scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A score is the inner product of two vectors whose entries are multiplied by ``scale`` and
    rounded down; higher scores come first, then smaller ids. The positives of an anchor are
    its first rows of the same label. The negatives of a positive are the anchor's first rows of
    other labels that score at most as much as the positive and at least ``least`` percent of it.
    Anchors are the rows that fulfil the condition ``anchors``.

    Ids are integers. Rows without id, label or vector, or with an entry that is null or not
    finite, take no part. Repeated rows count once. Of different rows that share an id, each
    counts; as an anchor, the smallest by label and vector does. Vectors have equal lengths.
    An empty table gives no rows.
    """
    spark = df.sparkSession
    valid = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    taking_part = df.where(valid & F.col(id).isNotNull() & F.col(label).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), F.expr(anchors).alias("is_anchor")
        if isinstance(anchors, str) else anchors.alias("is_anchor")).distinct()
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x.cast("double") * scale) + 1, 2))
    table = cut_lineage(taking_part)
    size = table.agg(F.max(norm).alias("norm"), F.max(F.size("vector")).alias("size"), F.count(F.lit(1)).alias("rows"),
                     F.count_if("is_anchor").alias("anchors")).collect()[0]
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not size.anchors:
        return spark.createDataFrame([], columns)
    system = ResidueSystem(size.size, size.norm)
    rows = table.repartition(max(spark.sparkContext.defaultParallelism, -(-size.rows * size.anchors // PAIRS)))

    any_score = F.array(F.struct(F.lit(_MOST).alias("high"), F.lit(_LEAST).alias("low"))).cast(_WINDOWS)
    chosen = table.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    chosen = cut_lineage(chosen.withColumn("windows", any_score).orderBy("label", "id"))
    pairs = cut_lineage(_closest(rows, chosen, lambda files: _Search(files, system, scale, positives, True))
                        .select(F.col("anchor").alias("id"), F.col("id").alias("positive_id"), F.col("score").alias("high")))
    window = F.struct("high", (F.col("high") - F.expr(f"floor(cast(high as decimal(20,0)) * {100 - least} / 100)")).cast("long").alias("low"))
    near = pairs.groupBy("id").agg(F.collect_set(window).cast(_WINDOWS).alias("windows"))
    found = _closest(rows, cut_lineage(chosen.drop("windows").join(near, "id")), lambda files: _Search(files, system, scale, negatives, False))
    found = found.select(F.col("anchor"), F.col("high"), F.col("id").alias("negative_id"), F.col("score"), "rank")
    return pairs.join(found, (pairs["id"] == found["anchor"]) & (pairs["high"] == found["high"])).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", pairs["high"].alias("positive_score"),
        F.col("score").alias("negative_score"))
