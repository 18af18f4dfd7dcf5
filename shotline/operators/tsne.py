"""t-SNE of one group of rows in time n log n (Barnes-Hut, van der Maaten 2014), in NumPy.

Each row is drawn only to its nearest neighbours, so affinities are sparse.
What pushes it away from all others is summed over the cells of a quadtree: a
cell that is small against its distance counts as one heavy point. All rows
walk down the tree together, one level at a time.

Used per machine-day through ``applyInPandas``. A machine makes one shot at a
time, so a group holds some thousand rows at most.
"""

from __future__ import annotations

import numpy as np

#: Groups up to this size sum all pairs, which costs less there than a tree.
ALL_PAIRS = 3000


def _nearest(x: np.ndarray, k: int, block: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest other rows of each row, and their squared distances."""
    sq = (x * x).sum(1)
    near, far = [], []
    for at in range(0, len(x), block):
        d2 = np.maximum(sq[at : at + block, None] + sq - 2 * x[at : at + block] @ x.T, 0.0)
        d2[np.arange(len(d2)), np.arange(at, at + len(d2))] = np.inf
        best = np.argpartition(d2, k - 1, axis=1)[:, :k]
        near.append(best)
        far.append(np.take_along_axis(d2, best, axis=1))
    return np.concatenate(near), np.concatenate(far)


def affinities(d2: np.ndarray, perplexity: float, tol: float = 1e-5, iters: int = 100) -> np.ndarray:
    """Row-wise Gaussian weights whose entropy matches log(perplexity), by bisection on all rows at once."""
    target = np.log(perplexity)
    d2 = d2 - d2.min(axis=1, keepdims=True)
    beta, low, high = np.ones(len(d2)), np.zeros(len(d2)), np.full(len(d2), np.inf)
    for _ in range(iters):
        w = np.exp(-d2 * beta[:, None])
        total = w.sum(axis=1)
        above = np.log(total) + beta * (d2 * w).sum(axis=1) / total - target
        if (np.abs(above) < tol).all():
            break
        low, high = np.where(above > 0, beta, low), np.where(above > 0, high, beta)
        beta = np.where(np.isinf(high), beta * 2, (low + high) / 2)
    w = np.exp(-d2 * beta[:, None])
    return w / w.sum(axis=1, keepdims=True)


def _joint(near: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symmetric affinities as rows, columns and values that add up to one."""
    n, k = near.shape
    row = np.repeat(np.arange(n), k)
    pair, place = np.unique(np.concatenate([row * n + near.ravel(), near.ravel() * n + row]), return_inverse=True)
    return pair // n, pair % n, np.bincount(place, np.tile(p.ravel(), 2)) / (2 * n)


def _spread_bits(x: np.ndarray) -> np.ndarray:
    """Put a zero between any two bits of numbers below 2 ** 16."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        x = (x | (x << shift)) & mask
    return x


def _quadtree(y: np.ndarray) -> tuple[float, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Side length, and per level the weight and centre of each cell in use and where its children begin."""
    depth = min(int(np.log2(len(y)) / 2) + 4, 15)
    side = float((y.max(axis=0) - y.min(axis=0)).max()) * (1 + 1e-9) + 1e-300
    at = np.minimum(((y - y.min(axis=0)) / side * 2**depth).astype(np.int64), 2**depth - 1)
    code = _spread_bits(at[:, 0]) << 1 | _spread_bits(at[:, 1])
    order = np.argsort(code, kind="stable")
    code, weight, total = code[order], np.ones(len(y)), y[order]
    levels = []
    for level in range(depth + 1):
        begin = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
        ends = np.append(begin, len(code))
        code, weight, total = code[begin] >> 2, np.add.reduceat(weight, begin), np.add.reduceat(total, begin)
        levels.append((weight, total / weight[:, None], ends))
    return side, levels[::-1]


def repulsion(y: np.ndarray, theta: float = 0.5) -> tuple[np.ndarray, float]:
    """Per row the sum of ``q ** 2 * (y - other)``, and the sum of ``q`` over all pairs, with ``q = 1 / (1 + distance ** 2)``."""
    n = len(y)
    push, total = np.empty_like(y), -float(n)
    if n <= ALL_PAIRS:
        sq, one = (y * y).sum(axis=1), np.ones(n)
        # one product gives 1 + distance ** 2 of all pairs, another both sums over them;
        # rounding to single precision is far below what the tree leaves out
        left, right, sums = (a.astype(np.float32) for a in (np.column_stack([y, sq, one]), np.stack([-2 * y[:, 0], -2 * y[:, 1], one, sq + 1.0]), np.column_stack([y, one])))
        for at in range(0, n, 64):
            some = slice(at, at + 64)
            q = left[some] @ right
            np.reciprocal(q, out=q)
            total += float(q.sum())
            q *= q
            made = q @ sums
            push[some] = y[some] * made[:, 2:] - made[:, :2]
        return push, total
    side, levels = _quadtree(y)
    push[:] = 0
    (x0, x1), row, cell = np.ascontiguousarray(y.T), np.arange(n), np.zeros(n, np.int64)
    for level, (weight, centre, children) in enumerate(levels):
        away0, away1 = x0[row] - centre[:, 0][cell], x1[row] - centre[:, 1][cell]
        d2 = away0 * away0 + away1 * away1
        heavy = weight[cell]
        done = (d2 > (side / 2**level / theta) ** 2) | (heavy == 1) if theta and level < len(levels) - 1 else (heavy == 1) | (level == len(levels) - 1)
        q = 1.0 / (1.0 + d2[done])
        part = heavy[done] * q
        total += float(part.sum())
        part *= q
        push[:, 0] += np.bincount(row[done], part * away0[done], n)
        push[:, 1] += np.bincount(row[done], part * away1[done], n)
        if done.all():
            break
        row, cell = row[~done], cell[~done]
        # the level below lists the children of a cell side by side
        count = np.diff(children)[cell]
        row = np.repeat(row, count)
        cell = np.repeat(children[cell] - np.cumsum(count) + count, count) + np.arange(len(row))
    return push, total


def tsne(x: np.ndarray, perplexity: float = 10.0, iters: int = 500, seed: int = 1, exaggeration: float = 12.0, early: int = 250) -> np.ndarray:
    """Two-dimensional embedding by gradient descent with momentum and early exaggeration."""
    n = x.shape[0]
    if n < 3:
        return np.zeros((n, 2))
    perplexity = min(perplexity, (n - 1) / 3.0)
    near, d2 = _nearest(x, min(n - 1, int(3 * perplexity) + 1))
    row, column, p = _joint(near, affinities(d2, perplexity))
    y = np.random.default_rng(seed).normal(0, 1e-4, (n, 2))
    update, gains = np.zeros_like(y), np.ones_like(y)
    rate = max(n / exaggeration / 4.0, 50.0)
    # pairs are in the order of their rows, and every row has some
    many = np.bincount(row, minlength=n)
    begin = np.cumsum(many) - many
    for it in range(iters):
        away = [np.repeat(at, many) - at[column] for at in np.ascontiguousarray(y.T)]
        pull = p * (exaggeration if it < early else 1.0) / (1.0 + away[0] * away[0] + away[1] * away[1])
        pull = np.column_stack([np.add.reduceat(pull * axis, begin) for axis in away])
        push, total = repulsion(y)
        grad = 4.0 * (pull - push / max(total, 1e-12))
        gains = np.where(np.sign(grad) != np.sign(update), gains + 0.2, gains * 0.8).clip(0.01)
        update = (0.5 if it < early else 0.8) * update - rate * gains * grad
        y = y + update
        y = y - y.mean(axis=0)
    return y
