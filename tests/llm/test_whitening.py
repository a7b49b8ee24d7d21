"""Whitening against a plain eigenvalue decomposition of the same vectors."""

import math

import numpy as np
import pytest

from tidemark.llm.queries import whitened_embeddings
from tidemark.llm.whitening import whiten


def check(rows, vectors, wanted=4):
    """Compare whitened rows (id, n, deviation, whitened, explained) with numpy's results for ``vectors`` by id."""
    steps = {k: np.floor(256 * np.array(v, float)).astype(int) for k, v in vectors.items()}
    fit = np.unique(np.array(list(steps.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:wanted], axes[:, ::-1][:, :wanted]
    expected = {k: (x - fit.mean(axis=0)) @ axes / np.sqrt(values) for k, x in steps.items()}
    signs = np.sign(sum(np.array(r[3]) * expected[r[0]] for r in rows))
    assert sorted(r[0] for r in rows) == sorted(vectors)
    for key, count, deviation, whitened, explained in rows:
        assert count == n and deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(steps[key], sums))
        np.testing.assert_allclose(np.array(whitened) * signs, expected[key], atol=1e-8)
        np.testing.assert_allclose(explained, values / np.var(fit, axis=0).sum(), rtol=1e-9)


def test_sample_table(spark, sample_dir):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sample_dir}/embeddings.parquet").collect()
               if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)}
    found = {}
    for r in whitened_embeddings(spark, sample_dir).orderBy("vec_id", "component").collect():
        assert r.identity_error < 1e-8
        row = found.setdefault(r.vec_id, (r.vec_id, r.n, r.deviation, [], []))
        row[3].append(r.whitened)
        row[4].append(r.explained)
    check(list(found.values()), vectors)


@pytest.mark.parametrize("scales", [[1.0] * 100, [1000, 30, 1, 0.9, *[0.5] * 96], [50, 40, 30, 20, *[0.0] * 40]])
def test_spectra(spark, scales):
    """Flat, steep and rank-deficient spectra, with more dimensions than the block has columns."""
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.standard_normal((len(scales), len(scales))))[0]
    data = dict(enumerate((rng.standard_normal((400, len(scales))) * scales @ turn).tolist()))
    df = spark.createDataFrame(list(data.items()), "id long, embedding array<double>")
    check([tuple(r) for r in whiten(df).select("id", "n", "deviation", "whitened", "explained").collect()], data)


def test_odd_rows(spark):
    """Nulls, holes, copies, short vectors, clashing names, and vectors that don't vary."""
    nan = float("nan")
    rows = [(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "b"), (3, None, "c"), (4, [None, 1.0], "d"), (5, [nan, 1.0], "e"),
            (6, [math.inf, 1.0], "f"), (7, [3.0], "g"), (None, [0.0, -1.0], "h")]
    df = spark.createDataFrame(rows, "id long, embedding array<double>, N string").withColumnsRenamed({"id": "a.b"})
    found = whiten(df).collect()
    assert sorted(r["a.b"] or 0 for r in found) == [0, 1, 2, 7]
    assert {r["n"] for r in found} == {3} and all(len(r["whitened"]) == 2 for r in found)
    alike = whiten(df.where("`a.b` < 3")).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in alike] == [(1, 0, [None, None], [0.0, 0.0])] * 2
    assert whiten(df.limit(0)).collect() == [] and whiten(df.where("`a.b` = 3")).collect() == []
