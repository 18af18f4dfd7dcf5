"""Thousands-suffix reading, t-SNE neighbourhoods and the exploration export."""

import numpy as np
import pytest

from shotline.functions.text import expand_k
from shotline.operators import tsne
from shotline.plans import explore


def test_expand_k_known_values(spark):
    df = spark.createDataFrame([("1.5K",), ("2 k",), ("7",), ("abc",), (None,)], "v string")
    got = [r[0] for r in df.select(expand_k("v")).collect()]
    assert got == [1500.0, 2000.0, 7.0, None, None]


def test_tsne_keeps_clusters_apart():
    rng = np.random.default_rng(0)
    x = np.vstack([rng.normal(0, 0.1, (40, 5)), rng.normal(5, 0.1, (40, 5))])
    y = tsne.tsne(x, perplexity=10, iters=500, seed=1)
    d = ((y[:, None, :] - y[None, :, :]) ** 2).sum(2)
    np.fill_diagonal(d, np.inf)
    nearest = d.argmin(1)
    same = (nearest < 40) == (np.arange(80) < 40)
    assert same.mean() >= 0.95


def test_the_tree_sums_what_all_pairs_sum(monkeypatch):
    rng = np.random.default_rng(2)
    y = np.vstack([rng.normal(0, 1, (700, 2)), rng.normal(30, 5, (300, 2)), np.zeros((50, 2))])
    push, total = tsne.repulsion(y)
    fine, _ = tsne.repulsion(y, theta=0.0)
    monkeypatch.setattr(tsne, "ALL_PAIRS", len(y))
    exact, exact_total = tsne.repulsion(y)
    assert np.allclose(fine, exact, atol=1e-2 * np.abs(exact).max())
    assert abs(total / exact_total - 1) < 0.01
    assert np.linalg.norm(push - exact) < 0.03 * np.linalg.norm(exact)


@pytest.mark.parametrize("all_pairs,error", [(0, 0.03), (3000, 0.001)])
def test_repulsion_is_that_of_a_plain_sum(monkeypatch, all_pairs, error):
    rng = np.random.default_rng(4)
    y = np.vstack([rng.normal(-60, 2, (900, 2)), rng.normal(60, 9, (600, 2)), np.zeros((20, 2))])
    away = y[:, None] - y
    q = 1 / (1 + (away**2).sum(axis=2))
    want = (q[..., None] ** 2 * away).sum(axis=1)
    monkeypatch.setattr(tsne, "ALL_PAIRS", all_pairs)
    push, total = tsne.repulsion(y)
    assert abs(total / (q.sum() - len(y)) - 1) < error
    assert np.linalg.norm(push - want) < error * np.linalg.norm(want)


def test_a_busy_day_sums_its_pairs_without_a_tree(monkeypatch):
    monkeypatch.delattr(tsne, "_quadtree")
    assert tsne.repulsion(np.random.default_rng(5).normal(0, 9, (1400, 2)))[0].shape == (1400, 2)


def test_a_long_machine_day_keeps_its_neighbours():
    # 1,450 shots in 29 groups of 50, as one machine makes them on a busy day
    rng = np.random.default_rng(3)
    group = np.repeat(np.arange(29), 50)
    x = rng.normal(0, 3, (29, 11))[group] + rng.normal(0, 0.3, (1450, 11))
    y = tsne.tsne(x, perplexity=10, iters=500, seed=1)
    near, _ = tsne._nearest(y, 5)
    assert (group[near] == group[:, None]).mean() > 0.95
    assert np.array_equal(y, tsne.tsne(x, perplexity=10, iters=500, seed=1))


def test_every_day_is_embedded_whole(spark, sf001):
    rows = explore.embed_tsne(spark, sf001).toPandas()
    assert len(rows) == rows["idx"].nunique() > 0
    assert rows[["dim_1", "dim_2"]].notna().all(axis=None)
