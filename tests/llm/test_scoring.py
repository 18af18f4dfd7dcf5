"""Word-count scores against plain Python, and tables without rows."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shotline.llm import attention, queries


def expected(rows):
    """(held_out, n_tokens, n_known, train_tokens, base_score) of each document."""
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    tokens = {key: [*re.findall("[^\x20\x09-\x0D]+", lower(text)), None] for key, text in rows}
    held_out = {key: zlib.crc32(str(key).encode()) % 10 == 0 for key in tokens}
    counts = Counter(token for key, found in tokens.items() if not held_out[key] for token in found)
    total, made = sum(counts.values()), {}
    for key, found in tokens.items():
        score = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in found)
        made[key] = (held_out[key], len(found), sum(counts[t] > 0 for t in found), total, pytest.approx(score))
    return made


def test_probabilities_are_those_that_training_sees():
    random = np.random.default_rng(1)
    model = attention.Model(50, seed=2)
    model.set_experts(random.uniform(0, 9, (50, attention.EXPERTS)).astype(np.float32))
    made = attention.windows(random.integers(0, 48, 130), np.array([0, 70, 70, 130]), 49)
    _, p, *_ = model.explain(made, slice(None))
    assert np.allclose(model.probabilities(made.inputs, made.targets, made.scored), p, rtol=1e-4)
