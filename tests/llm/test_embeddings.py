"""Hard negatives and whitening against plain numpy, on small rows with odd ones among them."""

import numpy as np
import pytest
from meterworks.llm import hard_negatives, whitening
from meterworks.llm.residues import ResidueSystem
from pyspark.sql import functions as F


@pytest.mark.parametrize("size,largest", [(1, 3), (7, 10 ** 6), (64, 2 ** 20), (3000, 500)])
def test_residue_products_are_exact(size, largest):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-largest, largest, (5, size)), rng.integers(-largest, largest, (6, size))
    a[0], b[0] = largest, -largest
    system = ResidueSystem(size, float(size) * largest * largest)
    assert (system.product(system.split(a.astype(float)), system.split(b.astype(float))) == a @ b.T).all()


def test_products_beyond_64_bits_are_refused():
    with pytest.raises(ValueError):
        ResidueSystem(4, 2.0 ** 63)


VECTORS = "id long, vector array<float>, label int, anchor long"


def _embeddings(n=300, seed=5):
    """Rows close to a few centres, so that other labels are near; with ties and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + rng.normal(scale=0.4, size=6)).astype(np.float32).tolist(), int(rng.integers(3)), 1) for i in range(n)]
    rows += [(n + i, rows[i][1], rows[i][2], 1) for i in range(40)] + rows[:20]
    odd = [(None, rows[0][1], 1, 1), (9001, None, 1, 1), (9010, rows[0][1], None, 1), (9020, [float("nan")] * 6, 1, 1),
           (9030, [float("inf")] + [0.0] * 5, 1, 1), (9040, [None] * 6, 1, 1), (9050, [], 1, 1)]
    return rows, odd


def test_hard_negatives_equal_brute_force(spark):
    rows, odd = _embeddings()
    found = hard_negatives.mine(spark.createDataFrame(rows + odd, VECTORS).repartition(5), F.col("id") % 10 == 0, "id", "vector", "label",
                                positives=3, negatives=4, least=70)
    kept = {(i, label, tuple(v)) for i, v, label, _ in rows}
    ids, labels, vectors = map(np.array, zip(*sorted(kept)))
    whole = np.floor(256 * vectors).astype(int)
    scores, expected = whole @ whole.T, set()
    for a in np.flatnonzero(ids % 10 == 0):
        order = [j for j in np.lexsort((ids, -scores[a])) if ids[j] != ids[a]]
        for p in [j for j in order if labels[j] == labels[a]][:3]:
            near = [j for j in order if labels[j] != labels[a] and 70 * scores[a, p] <= 100 * scores[a, j] <= 100 * scores[a, p]][:4]
            expected |= {tuple(map(int, (ids[a], ids[p], r, ids[j], scores[a, p], scores[a, j]))) for r, j in enumerate(near, 1)}
    result = found.collect()
    assert len(result) == len(expected) > 100 and set(map(tuple, result)) == expected


def test_hard_negatives_of_no_rows(spark):
    _, odd = _embeddings()
    for rows in ([], odd):
        assert hard_negatives.mine(spark.createDataFrame(rows, VECTORS), "true", "id", "vector", "label").count() == 0


def test_rank_one_updates():
    rng = np.random.default_rng(2)
    for size in (1, 2, 9, 30):
        for kind in range(4):  # wide ranges, many equal eigenvalues, rows along the axes, rows of zeros
            values, vectors, whole = np.zeros(size), np.eye(size), np.zeros((size, size))
            for _ in range(3 * size):
                v = [rng.normal(size=size) * 10.0 ** rng.integers(-4, 4), rng.integers(-1, 2, size).astype(float),
                     np.eye(size)[rng.integers(size)], np.zeros(size)][kind]
                values, vectors = whitening.add_rank_one(values, vectors, v)
                whole += np.outer(v, v)
            assert np.allclose(vectors * values @ vectors.T, whole, rtol=0, atol=1e-12 * max(1, abs(whole).max()))
            assert np.allclose(vectors.T @ vectors, np.eye(size), rtol=0, atol=1e-12) and (np.diff(values) >= 0).all()


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)) * 50).astype(int) + 10 ** 6
    x = np.c_[x, x[:, 0] + x[:, 1]]  # one direction has no variance
    rows = [(i, v.tolist()) for i, v in enumerate(np.r_[x, x[:90]])] + [(None, x[0].tolist()), (1, None), (2, [None] * 6), (3, [])]
    df = spark.createDataFrame(rows, "row long, whitened array<long>").repartition(40)
    found, model = whitening.whiten(df, "whitened", components=9)
    result = found.collect()
    distinct = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, vectors = values[:0:-1], vectors[:, :0:-1]
    assert model.n == len(distinct) and model.sums == distinct.sum(axis=0).tolist() and model.error < 1e-9
    assert np.allclose(model.variances, values) and len(result) == 491
    expected = (np.array([r.row.whitened for r in result]) - distinct.mean(axis=0)) @ vectors / np.sqrt(values)
    got = np.array([r.whitened for r in result])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)


def test_whitening_of_no_rows(spark):
    found, model = whitening.whiten(spark.createDataFrame([(1, None)], "id long, x array<long>"), "x")
    assert model is None and found.count() == 0
