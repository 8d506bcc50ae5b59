"""Hard negatives and whitening against brute force in numpy, on small tables with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetide.llm import negatives, whitening
from pricetide.llm.whitening import leading_components

SCHEMA = "vec_id long, embedding array<float>, label int, x string, id string"
ODD = [(None, [1.0] * 11, 1), (7001, None, 1), (7002, [1.0] * 10 + [None], 1), (7003, [1.0] * 10 + [float("nan")], 1),
       (7004, [float("inf")] * 11, 1), (7005, [1.0], 1), (7006, [], 2)]


@pytest.fixture(scope="module")
def made():
    """Vectors made up for the test, with ties, a hot label and one vector that many rows share."""
    rng = np.random.default_rng(3)
    x = np.round(rng.standard_normal((400, 11)) * np.linspace(2, 0.5, 11), 2).astype(np.float32)
    x[100:220] = x[100]
    labels = np.where(np.arange(400) % 3 == 0, 0, rng.integers(0, 5, 400))
    return x, labels


@pytest.fixture(scope="module")
def vectors(spark, made):
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(*made))]
    rows += [*ODD, (7007, [1.0] * 11, None), rows[5], rows[5]]
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)


def expected_negatives(x, labels, every):
    """All rows ranked for every anchor, in plain loops."""
    x, ids, out = np.floor(x.astype(float) * 256).astype(int), np.arange(len(x)), []
    for a in ids[::every]:
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(near[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("small_tiles", [False, True])
def test_hard_negatives(vectors, made, small_tiles, monkeypatch):
    if small_tiles:
        monkeypatch.setattr(negatives, "MOST_ROWS", 64)
        monkeypatch.setattr(negatives, "TABLE_SUMS", 256 * 2 * 9)
        monkeypatch.setattr(negatives, "HELD", 100)
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected_negatives(*made, 10)


def test_lookups_are_inner_products():
    rng = np.random.default_rng(0)
    anchors, rows = rng.integers(-300, 300, (7, 21)), rng.integers(0, 1 << 11, (50, 21))
    scores = negatives.looked_up(negatives.subset_sums(anchors), negatives.bit_planes(rows, 11))
    assert (scores == rows @ anchors.T).all()


def test_hard_negatives_without_partners(vectors):
    assert negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
    assert negatives.hard_negatives(vectors, F.lit(False)).count() == 0
    assert negatives.hard_negatives(vectors.where("label = 0"), F.lit(True)).count() == 0


def test_whitening(vectors, made):
    x = np.floor(np.vstack([made[0], made[0][5], made[0][5], np.ones(11)]).astype(float) * 100).astype(int)
    ids = [*range(400), 5, 5, 7007]
    n, apart = len(x), x * len(x) - x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    rows = whitening.whiten(vectors.where("vec_id IS NOT NULL"), k=3, scale=100).collect()
    assert len(rows) == 3 * n and {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-12
    for component in (1, 2, 3):
        own = sorted((r for r in rows if r.component == component), key=lambda r: r.vec_id)
        order = np.argsort(ids, kind="stable")
        want = (apart / n @ axes[:, component - 1] / np.sqrt(values[component - 1]))[order]
        got = np.array([r.whitened for r in own])
        assert np.abs(got * np.sign(got @ want) - want).max() < 1e-9
        assert [r.deviation for r in own] == np.square(apart).sum(axis=1)[order].tolist()
        assert abs(own[0].explained - values[component - 1] / values.sum()) < 1e-12


def test_whitening_without_variance(spark, vectors):
    assert whitening.whiten(vectors.limit(0)).count() == 0
    assert whitening.whiten(vectors.where("vec_id = 100")).count() == 0
    assert whitening.whiten(vectors.where("vec_id BETWEEN 100 AND 219"), scale=256).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


@pytest.mark.parametrize("spectrum", [np.linspace(1, 0.97, 300), 0.9 ** np.arange(300), np.r_[np.ones(4), np.full(296, 0.5)]])
def test_components_of_wide_matrices(spectrum):
    """Flat, steep and repeated spectra, wider than the block of vectors."""
    axes = np.linalg.qr(np.random.default_rng(1).standard_normal((300, 300)))[0]
    matrix = axes * spectrum @ axes.T
    values, found = leading_components(lambda block: matrix @ block, 300, 4)
    assert np.abs(values - spectrum[:4]).max() < 1e-12
    assert np.linalg.norm(matrix @ found - found * values) < 1e-9
