"""Reading text tables and running per-text Python functions inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterworks.session import prepare

#: One run of the characters that separate words: space, tab, line feed, vertical tab,
#: form feed and carriage return.
SPACES = r"[\x20\x09-\x0D]+"


#: Limits of what a Python worker gets at once: whole texts, and what it makes of them, are large.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. Also sets :data:`BATCH_SETTINGS` on the session."""
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, value)
    return prepare(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: str) -> list[bytes]:
    """The words of a text in UTF-8; they are separated by runs of :data:`SPACES`."""
    return text.encode().split()


def per_text(returns: str, start: Callable[[], Callable[[str], tuple]]) -> Callable[[Column], Column]:
    """A column function from a text to a struct of the fields in ``returns``.

    ``start`` runs once per task and gives the function of one text. Null counts as
    the empty text. Only the text column travels to Python.
    """
    names = StructType.fromDDL(returns).names

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        function = start()
        for batch in batches:
            rows = [function(x if isinstance(x, str) else "") for x in batch]
            yield pd.DataFrame(rows, columns=names)

    return F.pandas_udf(apply, returns)


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that no name can clash with added columns."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def identity(id: str, text: str) -> Column:
    """Tells rows apart even where ids repeat; equal rows are the same."""
    return F.xxhash64(F.col(id), F.col(text))


#: Stands for a missing id; after all others.
NO_ID = (1 << 63) - 1


def place(id: Column, own: Column, position: Column) -> Column:
    """A number that orders positions within texts by an integer id, null last. Texts that
    share an id are told apart by their :func:`identity` ``own``."""
    number = F.coalesce(id.cast("long"), F.lit(NO_ID)).cast("decimal(19,0)") * F.expr(str(1 << 63))
    return number + (F.pmod(own, F.lit(1 << 31)) * F.lit(1 << 32) + position).cast("decimal(19,0)")


def id_of(place: str) -> Column:
    """The id that :func:`place` was made from."""
    return F.nullif(F.expr(f"(`{place}` - pmod(`{place}`, {1 << 63})) div {1 << 63}"), F.lit(NO_ID))
