"""Removing blocks of lines that repeat across texts, such as menus and notices.

Only built-in functions run here. Content decides where chunks begin and end: a hash that
rolls over the lines chooses the boundary lines, so equal blocks are cut alike wherever they
stand. Its window is one line, as a wider one would reach out of short blocks. There are
three seeds, and each line is a boundary under two of them; so each two neighbours are both
boundaries under at least one, and no repeated block of two or more lines is missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.texts import identity, packed, place
from meterworks.session import cut_lineage

#: Ways to choose boundary lines: under each, one line in so many is none.
SEEDS = 3


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _between(ends: Column, piece: Callable[[Column, Column], Column]) -> Column:
    """``piece(start, length)`` for the stretch before each of the sorted ``ends``, which
    begins after the one before."""
    def stretch(end: Column, i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(ends, i - 1) + 1)
        return piece(start, end - start)

    return F.transform(ends, stretch)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _digest(chunk: Column) -> Column:
    """Finds candidates for equal chunks; their bytes are compared afterwards."""
    return F.substring(F.unhex(F.sha2(chunk, 256)), 1, 16)


def _chunk_text(lines: Column, start: Column, end: Column) -> Column:
    return F.array_join(F.slice(lines, start + 1, end - start + 1), "\n")


def chunks(text: Column) -> Column:
    """``(start, end, digest)`` of each chunk: its first and last line, counted from 0, and a
    digest of its text. Blank lines may lie in it, but not at its ends."""
    def between_bounds(full: Column, left_out: Column) -> Column:
        """Both ends of the chunks of all seeds as one number each, equal ones once."""
        def of_seed(seed: int) -> Column:
            bounds = F.filter(full, lambda i, k: F.get(left_out, k) != seed)
            return _with(bounds, lambda bounds: F.transform(
                F.slice(bounds, F.lit(1), F.greatest(F.size(bounds) - 1, F.lit(0))),
                lambda start, k: F.shiftleft(start.cast("long"), 32) + F.get(bounds, k + 1)))

        return F.array_distinct(F.concat(*map(of_seed, range(SEEDS))))

    def found(lines: Column, full: Column) -> Column:
        def chunk(both: Column) -> Column:
            start, end = F.shiftright(both, 32).cast("int"), both.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
            return F.struct(start.alias("start"), end.alias("end"), _digest(_chunk_text(lines, start, end)).alias("digest"))

        hashes = F.transform(full, lambda i: F.pmod(F.xxhash64(F.get(lines, i)), F.lit(SEEDS)))
        return F.transform(_with(hashes, lambda left_out: between_bounds(full, left_out)), chunk)

    def with_words(lines: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(lines, i).rlike(r"\S"))

    return _with(_lines(text), lambda lines: _with(with_words(lines), lambda full: found(lines, full)))


def drop_repeated_chunks(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(row, text, n_chunks, n_removed)`` for each row of ``df``, which is packed into ``row``.

    A chunk that occurs several times stays where it is first, by id, text and position;
    elsewhere all its lines are removed. ``n_chunks`` and ``n_removed`` count the lines at which
    chunks, and removed ones, begin. Ids are integers; rows without one come last. Rows that
    repeat id and text are one text: all are treated alike. Null texts are empty. Should
    chunks with different bytes ever share a digest, they all stay.
    """
    own = identity(id, text).alias("own")
    each = df.select(F.col(id).alias("id"), own, F.explode(chunks(F.col(text))).alias("c")).select(
        "own", "c.*", place(F.col("id"), F.col("own"), F.col("c.start")).alias("place"))
    repeated = each.groupBy("digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    marks = (each.join(repeated, "digest").groupBy("own")
             .agg(F.collect_set(F.struct("start", "end", "digest", (F.col("place") != F.col("first")).alias("later"))).alias("marks")))
    rows = cut_lineage(df.select(packed(df).alias("row"), own).join(marks, "own", "left"))
    lines = _lines(F.col("row").getField(text))

    # Compare the bytes of all chunks that share a digest.
    texts = _with(lines, lambda lines: F.transform("marks", lambda m: F.struct(m["digest"].alias("digest"), _chunk_text(lines, m["start"], m["end"]).alias("bytes"))))
    different = rows.select(F.inline(texts)).distinct().groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    unequal = cut_lineage(rows.select("own", F.inline("marks")).join(different, "digest").groupBy("own").agg(F.collect_set("digest").alias("unequal")))

    def rebuilt(lines: Column) -> Column:
        ends = F.concat("gone", F.array(F.size(lines)))
        stays = _with(ends, lambda ends: F.flatten(_between(ends, lambda start, length: F.slice(lines, start + 1, length))))
        n_full = F.size(F.filter(lines, lambda x: x.rlike(r"\S")))
        return F.struct(F.array_join(stays, "\n").alias("text"), F.greatest(n_full - 1, F.lit(0)).alias("n_chunks"))

    none = F.array()
    later = F.filter(F.coalesce("marks", none.cast(rows.schema["marks"].dataType)),
                     lambda m: m["later"] & ~F.array_contains(F.coalesce("unequal", none.cast("array<binary>")), m["digest"]))
    removed = rows.join(unequal, "own", "left").select("row", later.alias("later")).select(
        "row", F.size(F.array_distinct("later.start")).alias("n_removed"),
        F.sort_array(F.array_distinct(F.flatten(F.transform("later", lambda m: F.sequence(m["start"], m["end"]))))).alias("gone"))
    return removed.select("row", _with(lines, rebuilt).alias("clean"), "n_removed").select("row", "clean.text", "clean.n_chunks", "n_removed")
