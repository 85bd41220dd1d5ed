"""Whitening of embeddings: principal components of unit variance without correlation.

The eigendecomposition of the covariance is built up as rows arrive. Each centred row adds a
matrix of rank one, and the new eigenvalues are the roots of a secular equation. Partitions
do this on their own, and their results are joined by further updates of rank one. A last
pass over all rows refines the outcome (Rayleigh-Ritz) and measures what is left to correct.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.texts import packed
from meterworks.session import cut_lineage

#: Partial results that one task joins, and vector entries that it adds at once.
JOINED, ENTRIES = 16, 1 << 20
#: Largest entry by which the covariance of whitened rows may differ from the identity.
TOLERANCE = 1e-9
_EPS = np.finfo(float).eps


def add_rank_one(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors of a symmetric matrix plus ``v v^T``, from those before."""
    z = vectors.T @ v
    size = float(z @ z)
    scale = max(abs(values[-1]), size)
    if size <= _EPS * scale * _EPS:
        return values, vectors
    vectors = vectors.copy()
    # Deflation: of equal eigenvalues, all but one can be turned so that v has no part in them ...
    last = 0
    for i in range(1, len(values)):
        if values[i] - values[last] <= 8 * _EPS * scale and z[last] != 0:
            length = np.hypot(z[last], z[i])
            c, s = z[i] / length, z[last] / length
            vectors[:, [last, i]] = vectors[:, [last, i]] @ np.array([[c, s], [-s, c]])
            z[last], z[i] = 0, length
        last = i
    moving = np.flatnonzero(np.abs(z) > 8 * _EPS * np.sqrt(scale))  # ... and eigenpairs without a part stay.
    if not len(moving):
        return values, vectors
    poles, z = values[moving], z[moving]
    roots, gaps = _secular_roots(poles, z * z)
    # Weights for which these roots are exact keep the eigenvectors orthogonal.
    others = poles[:, None] - poles[None, :]
    np.fill_diagonal(others, 1)
    ratios = np.abs(gaps)
    ratios[:, :-1] /= np.abs(np.where(np.tri(len(poles), len(poles) - 1, -1, dtype=bool), others[:, :-1], others[:, 1:]))
    weight = np.copysign(np.sqrt(ratios.prod(axis=1)), z)
    turned = weight[:, None] / gaps
    turned /= np.linalg.norm(turned, axis=0)
    values = values.copy()
    values[moving], vectors[:, moving] = roots, vectors[:, moving] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x))``, one after each pole, and ``poles - roots``.

    Each root is sought as its distance from the nearer pole, by halving the interval."""
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    width = ends - poles
    f = lambda gap: 1 + weights @ (1 / gap)
    distance = poles[:, None] - poles[None, :]
    upper = f(distance - width / 2) < 0  # the root is in the upper half
    upper[-1] = False
    base = np.where(upper, ends, poles)
    distance = poles[:, None] - base[None, :]
    low, high = np.where(upper, -width / 2, 0), np.where(upper, 0, np.where(np.arange(len(poles)) < len(poles) - 1, width / 2, width))
    for _ in range(60):
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        with np.errstate(divide="ignore", invalid="ignore"):
            below = f(distance - middle) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    offset = np.where(upper, np.where(high < 0, high, low), np.where(low > 0, low, high))
    return base + offset, distance - offset


@dataclass
class Spectrum:
    """Rows of whole numbers: how many, their sums, and the eigenpairs of their centred scatter."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, [0] * size, np.zeros(size), np.eye(size))

    def _with(self, n: int, sums: list[int], centred: np.ndarray) -> Spectrum:
        """Adds rows whose scatter around their own mean is that of the rows ``centred``."""
        values, vectors = self.values, self.vectors
        if self.n:  # the distance of the two means counts as one more row
            apart = np.array([a * n - b * self.n for a, b in zip(self.sums, sums)], dtype=float)
            values, vectors = add_rank_one(values, vectors, apart / np.sqrt(float(self.n) * n * (self.n + n)))
        for row in centred:
            values, vectors = add_rank_one(values, vectors, row)
        return Spectrum(self.n + n, [a + b for a, b in zip(self.sums, sums)], values, vectors)

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        """Adds a batch of rows. They are first reduced to as many as there are dimensions,
        with the same scatter; each of these is an update of rank one."""
        sums = [int(s) for s in rows.sum(axis=0)]
        centred = (rows - np.array([s // len(rows) for s in sums])).astype(float)
        return self._with(len(rows), sums, np.linalg.qr(centred - centred.mean(axis=0), mode="r"))

    def __add__(self, other: Spectrum) -> Spectrum:
        return self._with(other.n, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)


def _folded(df: DataFrame, join: Callable[[pd.DataFrame], pd.DataFrame]) -> pd.DataFrame | None:
    """Joins partial results, one a row, a few at a time in Spark's tasks, until one is left."""
    df = cut_lineage(df)
    while (n := df.count()) > JOINED:
        groups = -(-n // JOINED)
        df = cut_lineage(df.withColumn("group", F.pmod(F.xxhash64("task"), F.lit(groups))).groupBy("group").applyInPandas(
            lambda rows: join(rows).assign(task=rows["task"].min()), df.schema))
    rows = df.toPandas()
    return join(rows) if len(rows) else None


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """The vectors, as many at once as :data:`ENTRIES` allows."""
    held, entries = [], 0
    for batch in batches:
        if len(batch):
            held.append(np.stack(batch["x"].to_numpy()))
            entries += held[-1].size
        if entries >= ENTRIES:
            yield np.concatenate(held)
            held, entries = [], 0
    if held:
        yield np.concatenate(held)


def _pack(s: Spectrum) -> dict:
    return {"n": s.n, "sums": s.sums, "values": s.values, "vectors": s.vectors.ravel()}


def _unpack(row) -> Spectrum:
    return Spectrum(int(row.n), [int(s) for s in row.sums], np.asarray(row.values_), np.asarray(row.vectors).reshape(len(row.sums), -1))


def spectrum(rows: DataFrame) -> Spectrum | None:
    """The spectrum of all rows of a table with one column ``x``, or None without rows."""
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = None
        for x in _batches(batches):
            found = (found or Spectrum.empty(x.shape[1])).with_rows(x)
        if found:
            yield pd.DataFrame([_pack(found)]).rename(columns={"values": "values_"})

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        whole = reduce(Spectrum.__add__, map(_unpack, rows.itertuples()))
        return pd.DataFrame([_pack(whole)]).rename(columns={"values": "values_"})

    parts = rows.mapInPandas(part, "n long, sums array<long>, values_ array<double>, vectors array<double>")
    whole = _folded(parts.withColumn("task", F.spark_partition_id()), join)
    return None if whole is None else _unpack(next(whole.itertuples()))


@dataclass
class Whitening:
    """A fitted whitening. ``components`` holds unit eigenvectors as columns, by falling ``variances``."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float
    error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Whole numbers less their mean; only small numbers are rounded."""
        whole = np.array([s // self.n for s in self.sums])
        return (x - whole).astype(float) - np.array([s % self.n for s in self.sums]) / self.n

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def fit(rows: DataFrame, components: int, passes: int = 4) -> Whitening | None:
    """Fits a whitening to the distinct vectors of whole numbers in column ``x``; None without any.

    Each refining pass computes the covariance in the directions found so far and turns them
    to its eigenvectors, until whitened rows are uncorrelated within :data:`TOLERANCE`.
    Directions without variance are no components.
    """
    distinct = cut_lineage(rows.select("x").distinct())
    found = spectrum(distinct)
    if found is None:
        return None
    model = Whitening(found.n, found.sums, found.vectors[:, ::-1], np.maximum(found.values[::-1], 0) / found.n, 0.0, np.inf)

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for x in _batches(batches):
            turned = model.centred(x) @ model.components
            total = total + turned.T @ turned
        if np.ndim(total):
            yield pd.DataFrame({"products": [total.ravel()]})

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"products": [np.sum(np.stack(rows["products"].to_numpy()), axis=0)]})

    for _ in range(passes):
        parts = distinct.mapInPandas(part, "products array<double>").withColumn("task", F.spark_partition_id())
        covariance = _folded(parts, join)["products"][0].reshape(len(found.sums), -1) / found.n
        model.total = float(np.trace(covariance))
        kept = np.flatnonzero(model.variances > model.total * len(found.sums) * _EPS * 16)[:components]
        whitened = covariance[np.ix_(kept, kept)] / np.sqrt(np.outer(model.variances[kept], model.variances[kept]))
        model.error = float(np.abs(whitened - np.eye(len(kept))).max(initial=0))
        if model.error <= TOLERANCE:
            break
        variances, turn = np.linalg.eigh(covariance)
        model.components, model.variances = model.components @ turn[:, ::-1], np.maximum(variances[::-1], 0)
    return Whitening(found.n, found.sums, model.components[:, kept], model.variances[kept], model.total, model.error)


def whiten(df: DataFrame, vector: str, components: int = 16) -> tuple[DataFrame, Whitening | None]:
    """``(row, whitened)`` for each row of ``df``, which is packed into ``row``, and the model.

    ``vector`` is an array of longs, such as numbers in fixed point. Each different vector
    counts once in the fit. Rows whose vector is null, empty or has null entries are left out;
    repeated rows stay. All vectors have the same length. An empty table has no model.
    """
    valid = df.where(F.forall(F.col(vector), lambda x: x.isNotNull()) & (F.size(vector) > 0))
    model = fit(valid.select(F.col(vector).alias("x")), components)
    if model is None:
        return valid.select(packed(df).alias("row"), F.array().cast("array<double>").alias("whitened")), None

    def apply(x: pd.Series) -> pd.Series:
        return pd.Series(list(model(np.stack(x.to_numpy())))) if len(x) else pd.Series([], dtype=object)

    return valid.select(packed(df).alias("row"), F.pandas_udf(apply, "array<double>")(F.col(vector)).alias("whitened")), model
