"""Numeric column expressions: exact money, reported statistics, decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Quantities are exact decimals so sums never depend on row order.
QTY = "decimal(24,6)"
#: Unit prices.
PRICE = "decimal(13,8)"
#: Money after rounding to cents.
MONEY = "decimal(24,2)"
#: Tier amounts shown with four places.
AMOUNT4 = "decimal(24,4)"


def half_up(col: Column, places: int) -> Column:
    """Round a double as ``floor(x * 10^n + 0.5) / 10^n``; infinities pass through.

    This is the rounding used for reported statistics (z-scores, similarity,
    percentages). It differs from ``round`` on negative ties: -0.125 -> -0.12.
    """
    scale = float(10 ** places)
    x = col.cast("double")
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(finite, F.floor(x * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)).otherwise(x)


def money(col: Column, places: int = 2) -> Column:
    """Round an exact decimal half away from zero to ``places`` (Spark's decimal round)."""
    return F.round(col, places)


def decimal_text(col: Column) -> Column:
    """Shortest plain decimal text of a decimal: 20.000000 -> '20', 0.00000200 -> '0.000002'."""
    s = col.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")
    out = F.when(s.contains("."), trimmed).otherwise(s)
    return F.when(out == "-0", F.lit("0")).otherwise(out)


def grouped_quantity_text(col: Column) -> Column:
    """en-US display of a quantity: comma groups, at most 3 decimals, half away from zero."""
    return F.call_function("format_number", F.round(col.cast("decimal(38,6)"), 3), F.lit("#,##0.###"))
