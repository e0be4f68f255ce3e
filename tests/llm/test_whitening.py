"""Whitening against the covariance of all vectors, computed with whole numbers and numpy."""

import numpy as np
import pytest

from clubfolio.llm import whitening


def vectors():
    """Made-up vectors: correlated ones, many copies of one, and rows that take no part or are short."""
    rng = np.random.default_rng(4)
    rows = (rng.normal(size=(120, 5)) @ rng.normal(size=(5, 5)) + 3).astype(np.float32).tolist()
    rows += [rows[0]] * 60 + [rows[1]] * 2
    good = [*rows, [1.5, 2.0]]
    bad = [None, [None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("-inf"), 0.0, 0.0, 0.0, 0.0], [3e30] * 5]
    return good, bad


@pytest.mark.parametrize("count_copies", [True, False])
def test_matches_numpy(spark, count_copies):
    good, bad = vectors()
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate(good + bad)], "vec_id long, embedding array<float>, n string")
    got = whitening.whiten(frame.repartition(4), "vec_id", "embedding", components=4, count_copies=count_copies).toPandas()
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in [*v, 0.0, 0.0, 0.0][:5]] for v in good], object)
    fit = x if count_copies else np.array(sorted({tuple(r) for r in x}), object)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov((fit - 1_000_000).astype(float).T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    centred = (x - 1_000_000).astype(float) - (fit - 1_000_000).astype(float).mean(axis=0)

    assert len(got) == 4 * len(good) and set(got.n) == {n}
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert table.index.tolist() == list(range(len(good))) and table.columns.tolist() == [1, 2, 3, 4]
    for component in range(1, 5):
        want = centred @ directions[:, -component] / np.sqrt(values[-component])
        mine = table[component].to_numpy()
        assert np.allclose(mine * np.sign(mine @ want), want, atol=1e-9)
        assert np.allclose(got.explained[got.component == component], values[-component] / values.sum())
    deviations = got[got.component == 1].set_index("vec_id").deviation
    assert [int(deviations[i]) for i in range(len(good))] == [int(((n * r - sums) ** 2).sum()) for r in x]
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_no_variance_gives_no_components(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(frame, "vec_id", "embedding").count() == 0
    assert whitening.whiten(frame.limit(0), "vec_id", "embedding").count() == 0
    flat = spark.createDataFrame([(i, [float(i), 7.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert {r.component for r in whitening.whiten(flat, "vec_id", "embedding").collect()} == {1}
