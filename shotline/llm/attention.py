"""A small causal self-attention language model in NumPy.

The model reads subword ids and predicts each next one. Attention over the
ids before it yields the weights of a few experts; each expert is a
distribution over the vocabulary, so the mixture is a distribution as well and
scoring an id costs a handful of numbers instead of the whole vocabulary.

It learns from any number of texts, in passes that tasks share. Two passes count
what follows each id: ids that are followed by the same ids are of one kind, and
each kind begins one expert. Then every task takes gradient steps for attention
over all its windows and counts the ids that each expert explains (expectation
maximisation); weights are averaged and counts added up.
"""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass

import numpy as np

WIDTH = 16
HIDDEN = 24
EXPERTS = 48
WINDOW = 32
OVERLAP = 8
#: What follows an id is counted in this many groups of ids.
GROUPS = 64
#: The weights that gradient steps change.
LEARNED = ("query", "key", "value", "mix", "mix_bias", "choose")


@dataclass
class Windows:
    """Overlapping windows: inputs, targets, and the places where a target is scored here and in no other window."""

    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray
    text: np.ndarray


def previous(ids: np.ndarray, bounds: np.ndarray, start_id: int) -> np.ndarray:
    """The id before each one; ``start_id`` at the begin of a text."""
    before = np.roll(ids, 1)
    before[bounds[:-1][np.diff(bounds) > 0]] = start_id
    return before


def windows(ids: np.ndarray, bounds: np.ndarray, start_id: int, overlap: int = OVERLAP) -> Windows:
    """Cut texts into windows; every id of every text is scored exactly once.

    A window after the first of its text begins ``overlap`` ids early, and
    those ids only give context.
    """
    lengths, step = np.diff(bounds), WINDOW - overlap
    count = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // step)), 0)
    text = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = (bounds[text] + nth * step)[:, None] + np.arange(WINDOW)
    inside = at < bounds[text + 1][:, None]
    at = np.where(inside, at, bounds[text][:, None])
    return Windows(previous(ids, bounds, start_id)[at], ids[at], inside & ((np.arange(WINDOW) >= overlap) | (nth == 0)[:, None]), text)


def _exp(x: np.ndarray) -> np.ndarray:
    """In place. Products of far smaller results would be subnormal numbers, which are many times slower."""
    return np.exp(np.clip(x, -30, 30, out=x), out=x)


def _shares(x: np.ndarray) -> np.ndarray:
    # a product sums short rows faster than a reduction
    x /= (x @ np.ones(x.shape[-1], np.float32))[..., None]
    return x


class Model:
    """Weights ``w`` of the attention part and ``experts``, one row of probabilities for each id."""

    def __init__(self, vocabulary: int, seed: int = 0):
        random = np.random.default_rng(seed)
        normal = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else 1)).astype(np.float32)
        self.w = {
            "embed": normal(vocabulary, WIDTH) * np.float32(np.sqrt(vocabulary) * 0.3),
            "place": normal(WINDOW, WIDTH) * np.float32(0.3),
            "query": normal(WIDTH, WIDTH),
            "key": normal(WIDTH, WIDTH),
            "value": normal(WIDTH, WIDTH),
            "mix": normal(2 * WIDTH, HIDDEN),
            "mix_bias": np.zeros(HIDDEN, np.float32),
            "choose": normal(HIDDEN, EXPERTS),
            "last": np.zeros((vocabulary, EXPERTS), np.float32),
        }
        self.experts = np.full((vocabulary, EXPERTS), 1 / vocabulary, np.float32)
        self.past = np.tri(WINDOW, dtype=np.float32)

    def weights(self, inputs: np.ndarray, scored: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Expert weights at the scored places, and what the gradient needs."""
        w = self.w
        x = w["embed"][inputs] + w["place"]
        flat = x.reshape(-1, WIDTH)
        q, k, v = ((flat @ w[name]).reshape(x.shape) for name in ("query", "key", "value"))
        a = q @ k.transpose(0, 2, 1)
        a *= np.float32(WIDTH**-0.5)
        a = _shares(_exp(a) * self.past)
        z = np.concatenate([x, a @ v], -1)[scored]
        h = np.maximum(z @ w["mix"] + w["mix_bias"], 0)
        return _shares(_exp(h @ w["choose"] + w["last"][inputs[scored]])), (inputs, scored, x, q, k, v, a, z, h)

    def gradient(self, chosen: np.ndarray, share: np.ndarray, kept: tuple) -> dict[str, np.ndarray]:
        """Of the mean negative log probability; ``share`` is each expert's part in the target's probability."""
        w, (_, scored, x, q, k, v, a, z, h) = self.w, kept
        d = (chosen - share) / np.float32(len(chosen))
        g = {"choose": h.T @ d}
        d = d @ w["choose"].T * (h > 0)
        g["mix"], g["mix_bias"] = z.T @ d, d.sum(0)
        out = np.zeros_like(x)
        out[scored] = d @ w["mix"][WIDTH:].T
        da = out @ np.ascontiguousarray(v.transpose(0, 2, 1))
        da -= np.einsum("ijk,ijk->ij", da, a)[..., None]
        da *= a
        da *= np.float32(WIDTH**-0.5)
        flat = x.reshape(-1, WIDTH).T
        for name, part in (("query", da @ k), ("key", da.transpose(0, 2, 1) @ q), ("value", a.transpose(0, 2, 1) @ out)):
            g[name] = flat @ part.reshape(-1, WIDTH)
        return g

    def explain(self, made: Windows, part: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, tuple]:
        """For the scored targets of some windows: ids, probabilities, expert weights, shares, and gradient inputs."""
        scored = made.scored[part]
        chosen, kept = self.weights(made.inputs[part], scored)
        targets = made.targets[part][scored]
        share = chosen * self.experts[targets]
        p = share.sum(-1)
        share /= p[:, None]
        return targets, p, chosen, share, kept

    def probabilities(self, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> np.ndarray:
        """Of the scored targets, as ``explain`` has them, without what only training needs.

        Both softmaxes are divided by their sums after they have been summed up.
        """
        w = self.w
        x = w["embed"][inputs] + w["place"]
        projections = np.concatenate([w["query"] * np.float32(WIDTH**-0.5), w["key"], w["value"]], axis=1)
        made = (x.reshape(-1, WIDTH) @ projections).reshape(*inputs.shape, 3 * WIDTH)
        q, k, v = made[..., :WIDTH], made[..., WIDTH : 2 * WIDTH], made[..., 2 * WIDTH :]
        a = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
        _exp(a)
        a *= self.past
        seen = a @ v
        seen /= (a @ np.ones(WINDOW, np.float32))[..., None]
        h = x[scored] @ w["mix"][:WIDTH]
        h += seen[scored] @ w["mix"][WIDTH:]
        h += w["mix_bias"]
        np.maximum(h, 0, out=h)
        chosen = h @ w["choose"]
        chosen += w["last"][inputs[scored]]
        _exp(chosen)
        return np.einsum("ij,ij->i", chosen, self.experts[targets[scored]]) / (chosen @ np.ones(EXPERTS, np.float32))

    def log10_of_texts(self, ids: np.ndarray, bounds: np.ndarray, start_id: int, batch: int = 128) -> np.ndarray:
        """The log10 probability of each text."""
        made = windows(ids, bounds, start_id)
        p = [np.zeros(0, np.float32)]
        for first in range(0, len(made.text), batch):
            part = slice(first, first + batch)
            p.append(self.probabilities(made.inputs[part], made.targets[part], made.scored[part]))
        return np.bincount(np.repeat(made.text, made.scored.sum(1)), np.log10(np.concatenate(p).astype(np.float64)), len(bounds) - 1)

    def set_experts(self, counts: np.ndarray, smooth: float = 20.0) -> None:
        """Experts from counts; each is drawn towards the counts of all, and those towards even ones."""
        every = counts.sum(1, dtype=np.float64) + 0.1
        every /= every.sum()
        made = counts + smooth * every[:, None]
        self.experts = (made / made.sum(0)).astype(np.float32)

    def begin(self, follows: np.ndarray) -> np.ndarray:
        """Describe ids by how often each group of ids follows them, and return the kind of each id."""
        seen = follows.sum(1)
        made = np.sqrt((follows + follows.sum(0) / max(seen.sum(), 1.0)) / (seen[:, None] + 1.0))
        made -= np.average(made, axis=0, weights=seen + 1e-9)
        _, axes = np.linalg.eigh((made * seen[:, None]).T @ made)
        main = made @ axes[:, : -WIDTH - 1 : -1]
        self.w["embed"] = (main / (np.sqrt(np.average(main**2, axis=0, weights=seen + 1e-9)) + 1e-6)).clip(-4, 4).astype(np.float32)
        kind = _kinds(made, seen)
        self.w["last"][:] = 0
        self.w["last"][np.arange(len(kind)), kind] = 3
        return kind

    def merged(self, learned: np.ndarray) -> Model:
        """The model after a pass, from the sum of all tasks' results."""
        made, at = copy(self), self.experts.size
        made.w = dict(self.w)
        for name in LEARNED:
            now = self.w[name]
            made.w[name] = (learned[at : at + now.size] / learned[-1]).reshape(now.shape).astype(np.float32)
            at += now.size
        made.set_experts(learned[: self.experts.size].reshape(self.experts.shape))
        return made


class Learner:
    """One task's part of a pass: Adam steps from a shared model, and counts of the ids that its experts explain."""

    def __init__(self, model: Model, rate: float):
        self.model, self.rate, self.steps, self.learned = copy(model), rate, 0, 0
        self.model.w = dict(model.w)
        self.counts = np.zeros_like(model.experts)
        self.mean = {name: np.zeros_like(model.w[name]) for name in LEARNED}
        self.square = {name: np.zeros_like(model.w[name]) for name in LEARNED}

    def learn(self, ids: np.ndarray, bounds: np.ndarray, start_id: int, batch: int = 128) -> None:
        """Learn every id of some texts once."""
        made = windows(ids, bounds, start_id, overlap=0)
        found = []
        for first in range(0, len(made.text), batch):
            targets, _, chosen, share, kept = self.model.explain(made, slice(first, first + batch))
            found.append((targets, share))
            self._step(self.model.gradient(chosen, share, kept))
        if found:
            add_rows(self.counts, np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found]))
        self.learned += len(ids)

    def result(self) -> np.ndarray:
        """Everything learned as numbers that can be added up over tasks (see ``Model.merged``)."""
        return np.concatenate([self.counts.ravel(), *(self.model.w[name].ravel() * self.learned for name in LEARNED), [self.learned]])

    def _step(self, gradient: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for name, g in gradient.items():
            self.mean[name] += np.float32(0.1) * (g - self.mean[name])
            self.square[name] += np.float32(0.01) * (g * g - self.square[name])
            change = self.mean[name] / (1 - 0.9**self.steps) / (np.sqrt(self.square[name] / (1 - 0.99**self.steps)) + 1e-8)
            self.model.w[name] = self.model.w[name] - np.float32(self.rate) * change.astype(np.float32)


def add_rows(into: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """``into[at] += rows`` with repeated places added up."""
    order = np.argsort(at, kind="stable")
    sorted_at = at[order]
    first = np.flatnonzero(np.concatenate([[True], sorted_at[1:] != sorted_at[:-1]])) if len(at) else []
    if len(at):
        into[sorted_at[first]] += np.add.reduceat(rows[order], first, axis=0)


def count_pairs(ids: np.ndarray, others: np.ndarray, group: np.ndarray, groups: int, vocabulary: int) -> np.ndarray:
    """How often each id stands beside another one of each group."""
    return np.bincount(ids * groups + group[others], minlength=vocabulary * groups).reshape(vocabulary, groups)


def _kinds(follows: np.ndarray, seen: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Group ids by what follows them: k-means on their directions, with centres from the commonest ids."""
    follows = follows / (np.linalg.norm(follows, axis=1, keepdims=True) + 1e-9)
    common = np.argsort(-seen, kind="stable")[:4000]
    centres = follows[np.random.default_rng(0).choice(common[:400], EXPERTS)]
    for _ in range(rounds):
        kind = (follows[common] @ centres.T).argmax(1)
        for k in range(EXPERTS):
            centre = (follows[common] * np.sqrt(seen[common])[:, None])[kind == k].sum(0)
            centres[k] = centre / (np.linalg.norm(centre) + 1e-9)
    return (follows @ centres.T).argmax(1)
