"""Exact duplicates: texts that are identical but for the amount of white space.

Only built-in functions run here. Groups of copies may be very large, so they are merged
in steps that each leave one row per text: in every map task, then per digest and salt,
then per digest. Each step compares the full texts, not only their digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.llm.texts import SPACES, packed
from meterworks.session import cut_lineage

SALTS = 16


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def classes(rows: DataFrame) -> DataFrame:
    """``(digest, first, size, text)`` for each distinct text of ``rows (id, digest, text)``.
    ``text`` is null unless other texts have the same digest.

    Grouping by text as well as digest is the comparison of full contents. Spark merges
    the copies in each map task before either shuffle.
    """
    salted = (rows.groupBy("digest", "text", F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt"))
              .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size")))
    merged = (salted.repartition("digest").groupBy("digest", "text")
              .agg(F.min("first").alias("first"), F.sum("size").alias("size")))
    alike = F.count(F.lit(1)).over(Window.partitionBy("digest"))
    return merged.withColumn("alike", alike).select("digest", "first", "size", F.when(F.col("alike") > 1, F.col("text")).alias("text"))


def exact_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text", digest=sha256) -> DataFrame:
    """``(<id>, keep_id, group_size, kept, text_sha256)``, one row for each row of ``df``.

    Of equal texts the row with the smallest id stays. Null texts equal empty ones. Rows
    without an id are dropped if their group has a row with one. Of rows that repeat both
    id and text, one stays. ``digest`` sorts texts into groups; a weak one makes more work
    but gives the same groups.
    """
    rows = df.select(F.col(id).alias("id"), normalised(F.col(text)).alias("text"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    found = cut_lineage(classes(rows))
    repeat = F.row_number().over(Window.partitionBy("id", "digest", "check").orderBy("digest"))

    def attached(keys: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
        return keys.join(groups, on).select(
            F.col("id").alias(id), F.col("first").alias("keep_id"), F.col("size").alias("group_size"),
            (F.col("id").eqNullSafe(F.col("first")) & (F.col("repeat") == 1)).alias("kept"), "text_sha256")

    keys = rows.withColumn("text_sha256", F.col("digest") if digest is sha256 else F.sha2("text", 256))
    alone = attached(keys.select("id", "digest", "text_sha256", F.lit(0).alias("check")).withColumn("repeat", repeat),
                     found.where("text IS NULL").drop("text"), ["digest"])
    clashing = found.where("text IS NOT NULL")
    if clashing.isEmpty():
        return alone
    return alone.unionByName(attached(keys.withColumn("check", F.col("text")).withColumn("repeat", repeat),
                                      clashing, ["digest", "text"]))


def drop_exact_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one row of each distinct text, the one with the smallest id."""
    found = exact_duplicates(df, id, text)
    key = F.to_json(F.struct(F.col(id).alias("id"))).alias("key")  # tells null from any value
    stays = found.where("kept").select(key, F.col("text_sha256").alias("digest"))
    rows = df.select(key, sha256(normalised(F.col(text))).alias("digest"), packed(df).alias("row"))
    repeat = F.row_number().over(Window.partitionBy("key", "digest").orderBy("digest"))
    return rows.join(stays, ["key", "digest"], "left_semi").withColumn("repeat", repeat).where("repeat = 1").select("row.*")
