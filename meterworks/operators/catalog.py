"""Metric and pricing catalogs.

Catalogs are small configuration tables (a handful of rows). They are read
once, checked against a hard size bound, and turned into literal column
expressions, so metering needs no join at all and the event-type filter
reaches the Parquet scan as a pushed predicate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A catalog larger than this is not configuration; refuse to inline it.
MAX_CATALOG_ROWS = 10_000
AGGREGATIONS = ("COUNT", "SUM", "MAX")
METRIC_ARRAY_TYPE = ("array<struct<metric:string,aggregation:string,property:string,ordinal:int,"
                     "unit:string,metric_name:string>>")


@dataclass(frozen=True)
class Metric:
    ordinal: int
    code: str
    name: str
    event_type: str
    aggregation: str
    property: str | None
    unit: str


def _bounded_rows(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_CATALOG_ROWS + 1).collect()
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError(f"{what} has more than {MAX_CATALOG_ROWS} rows; it is not a catalog")
    return rows


class MetricCatalog:
    """The billable metrics, in invoice line order."""

    def __init__(self, metrics: list[Metric]):
        self.metrics = sorted(metrics, key=lambda m: (m.ordinal, m.code))
        for m in self.metrics:
            if m.aggregation not in AGGREGATIONS:
                raise ValueError(f"metric {m.code}: unknown aggregation {m.aggregation!r}")
            if m.aggregation != "COUNT" and not m.property:
                raise ValueError(f"metric {m.code}: {m.aggregation} needs a property")

    @classmethod
    def from_frame(cls, df: DataFrame) -> "MetricCatalog":
        rows = _bounded_rows(df.select("ordinal", "code", "name", "event_type", "aggregation",
                                       "property", "unit"), "metric catalog")
        return cls([Metric(r.ordinal, r.code, r.name, r.event_type, (r.aggregation or "").upper(),
                           r.property, r.unit) for r in rows])

    def get(self, code: str, aggregation: str | None = None) -> Metric:
        for m in self.metrics:
            if m.code == code:
                if aggregation and m.aggregation != aggregation:
                    raise ValueError(f"metric {code} is {m.aggregation}, not {aggregation}")
                return m
        raise ValueError(f"unknown metric {code!r}")

    def only(self, codes) -> "MetricCatalog":
        if codes is None:
            return self
        if isinstance(codes, str):
            codes = [codes]
        return MetricCatalog([self.get(c) for c in codes])

    @property
    def event_types(self) -> list[str]:
        return sorted({m.event_type for m in self.metrics})

    @property
    def codes(self) -> list[str]:
        return [m.code for m in self.metrics]

    def metric_structs(self) -> Column:
        """Array of (metric, aggregation, property, ordinal, unit, name) structs, one per metric."""
        return F.array(*[self._struct(m) for m in self.metrics])

    @staticmethod
    def _struct(m: Metric) -> Column:
        return F.struct(F.lit(m.code).alias("metric"), F.lit(m.aggregation).alias("aggregation"),
                        F.lit(m.property).cast("string").alias("property"),
                        F.lit(m.ordinal).alias("ordinal"), F.lit(m.unit).alias("unit"),
                        F.lit(m.name).alias("metric_name"))

    def metrics_for_type(self, event_type: Column) -> Column:
        """The metric structs fed by an event type (exact match); empty array otherwise."""
        expr = None
        for et in self.event_types:
            arr = F.array(*[self._struct(m) for m in self.metrics if m.event_type == et])
            expr = F.when(event_type == F.lit(et), arr) if expr is None else expr.when(event_type == F.lit(et), arr)
        empty = F.array().cast(METRIC_ARRAY_TYPE)
        return empty if expr is None else expr.otherwise(empty)

    def frame(self, spark) -> DataFrame:
        """The catalog as a small DataFrame (for joins against derived tables)."""
        return spark.createDataFrame(
            [(m.ordinal, m.code, m.name, m.event_type, m.aggregation, m.property, m.unit) for m in self.metrics],
            "ordinal int, metric string, metric_name string, event_type string, aggregation string, "
            "property string, unit string")


@dataclass(frozen=True)
class Tier:
    up_to: object
    unit_price: object


@dataclass(frozen=True)
class PricingRule:
    metric_code: str
    model: str
    currency: str
    unit_price: object
    tiers: tuple | None


class PricingCatalog:
    def __init__(self, rules: list[PricingRule]):
        self.rules = rules
        currencies = {r.currency for r in rules}
        if len(currencies) > 1:
            raise ValueError(f"pricing rules mix currencies: {sorted(currencies)}")
        self.currency = currencies.pop() if currencies else "USD"

    @classmethod
    def from_frame(cls, df: DataFrame) -> "PricingCatalog":
        rows = _bounded_rows(df.select("metric_code", "model", "currency", "unit_price", "tiers"),
                             "pricing rules")
        return cls([PricingRule(r.metric_code, r.model, r.currency, r.unit_price,
                                None if r.tiers is None else tuple(Tier(t.up_to, t.unit_price) for t in r.tiers))
                    for r in rows])

    def frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(r.metric_code, r.model, r.currency, r.unit_price,
              None if r.tiers is None else [(t.up_to, t.unit_price) for t in r.tiers]) for r in self.rules],
            "metric_code string, model string, currency string, unit_price decimal(13,8), "
            "tiers array<struct<up_to:decimal(24,6),unit_price:decimal(13,8)>>")
