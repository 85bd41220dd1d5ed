"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Each source is a queue of shuffled documents, repeated as often as allowed. A document's
virtual finish time is the number of words its queue has served by its end, divided by the
source's target. Taking documents in the order of finish times serves all sources in
proportion to their targets at every moment, so the mix can be cut at any total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.llm.texts import packed
from meterworks.session import cut_lineage

WEIGHTS = (5, 2, 1)
#: How often the mix may take a document, and so how many times its size a source may give.
REPEATS = 3
SEED = 20_011


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from rows ``(source, size)``.

    The sources in order, null last, take the weights in turn and share the total size by
    weight, but none gets more than ``repeats`` times what it has; the rest is shared among
    the others. So there is a level at which a source gets the lesser of that bound and
    level x weight. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    sources = sources.withColumn("most", F.col("source_size") * repeats).withColumn("fills_at", F.col("most") / F.col("weight"))
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    sources = sources.withColumn("total", F.sum("source_size").over(everything)).withColumn("level", (F.col("total") - full_before) / weight_left)
    level = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything)
    return sources.withColumn("level", level).select("source", "source_size", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def shuffled(df: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", seed: int = SEED) -> DataFrame:
    """``(id, source, size, place, part, row)`` for each row of ``df``, which is packed into
    ``row``: its random but repeatable place in its source's queue, and the part of the
    queue that holds it."""
    place = F.xxhash64(F.lit(seed), F.col(id), F.col(text))
    return df.select(F.col(id).alias("id"), F.col(source).alias("source"), n_words(F.col(text)).alias("size"),
                     place.alias("place"), F.shiftright(place, 48).alias("part"), packed(df).alias("row"))


def _served(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """``rows`` with the words that their queue has served by their end. Queues are summed
    in parts, so that a source with very many documents is spread over many tasks."""
    within = F.sum("size").over(Window.partitionBy("queue", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    keyed = rows.join(parts, rows.source.eqNullSafe(parts.source) & (rows.part == parts.part)).drop(parts.source, parts.part)
    return keyed.withColumn("served", within + F.col("ahead"))


def _finish(copy: Column) -> Column:
    return (copy * F.col("source_size") + F.col("served")) / F.col("target")


class Mix:
    """The decisions for one corpus: targets, the parts of the queues and where to cut.

    ``rows`` are :func:`shuffled` documents; only their narrow columns are written, to the
    shared checkpoint folder. Documents without words take no room and are in the mix once.
    """

    def __init__(self, rows: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS):
        self.repeats = repeats
        self.rows = cut_lineage(rows.drop("row"))
        wanted = targets(self.rows, weights, repeats)
        sums = self.rows.groupBy(F.col("source").alias("name"), "part").agg(F.sum("size").alias("words"))
        ahead = F.sum("words").over(Window.partitionBy("name").orderBy("part")) - F.col("words")
        self.parts = cut_lineage(
            sums.withColumn("ahead", ahead).join(wanted, F.col("name").eqNullSafe(F.col("source")))
            .select("source", "part", "ahead", "source_size", "target", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()).alias("queue")))
        self.cut = self._cut()

    def _cut(self) -> tuple | None:
        """Finish time and place of the last copy that fits, of all copies sorted over the
        whole cluster by finish time; None if there are no words at all."""
        copies = (_served(self.rows.where("size > 0"), self.parts)
                  .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(self.repeats - 1))))
                  .select(_finish(F.col("copy")).alias("finish"), "place", "copy", "size"))
        order = ["finish", "place", "copy"]
        queue = cut_lineage(copies.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("range", F.spark_partition_id()))
        total = self.rows.agg(F.sum("size")).first()[0]
        ranges = queue.groupBy("range").agg(F.sum("size").alias("words"))
        running = ranges.withColumn("up_to", F.sum("words").over(Window.orderBy("range")))
        last = running.where(F.col("up_to") >= F.lit(total)).orderBy("range").first()
        if last is None:
            return None
        up_to = F.sum("size").over(Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) + F.lit(last.up_to - last.words)
        fits = queue.where(F.col("range") == last.range).withColumn("up_to", up_to).where(F.col("up_to") <= F.lit(total))
        end = fits.orderBy(*[F.desc(c) for c in order]).first()
        if end is None:  # the first copy of that range no longer fits
            end = queue.where(F.col("range") < last.range).orderBy(*[F.desc(c) for c in order]).first()
        return tuple(end[c] for c in order) if end else (-1.0, 0, 0)

    def apply(self, rows: DataFrame) -> DataFrame:
        """:func:`shuffled` ``rows`` with ``source_size``, ``target`` and ``copies``."""
        served = _served(rows, self.parts)
        if self.cut is None:
            return served.withColumn("copies", F.lit(1))
        end = F.struct(*[F.lit(x) for x in self.cut])
        taken = [F.when(F.struct(_finish(F.lit(i)), F.col("place"), F.lit(i)) <= end, 1).otherwise(0) for i in range(self.repeats)]
        return served.withColumn("copies", F.when(F.col("size") == 0, 1).otherwise(sum(taken[1:], taken[0])))


def mixture(df: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
            weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS, seed: int = SEED) -> DataFrame:
    """``(<id>, size, source_size, target, taken, copies)`` for each row of ``df``: how many
    words the mix takes of it, as whole copies.

    The total of all sizes is kept. A null text has size 0; a null source is a source of its
    own, the last. Equal seeds give equal mixes; of rows that repeat both id and text, it is
    open which of them is taken once more.
    """
    mix = Mix(shuffled(df, id, text, source, seed), weights, repeats)
    return mix.apply(mix.rows).select(
        F.col("id").alias(id), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).cast("long").alias("taken"), F.col("copies").cast("int").alias("copies"))


def mixed(df: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
          weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS, seed: int = SEED) -> DataFrame:
    """The mix itself: the rows of ``df``, each as often as it is taken."""
    rows = shuffled(df, id, text, source, seed)
    taken = Mix(rows, weights, repeats).apply(rows)
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
