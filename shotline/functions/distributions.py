"""Student-t tail probabilities for correlation tests."""

from __future__ import annotations

import math

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(80)


def t_two_sided(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` (1 or more) degrees of freedom.

    With t = sqrt(dof) * tan(angle) the density becomes a power of the cosine,
    which is integrated from the angle of ``t`` to where it has fallen by
    twenty orders of magnitude.
    """
    if t is None or dof is None or not np.isfinite(t) or dof < 1:
        return float("nan")
    first = math.atan(abs(t) / math.sqrt(dof))
    last = math.pi / 2 if dof == 1 else math.acos(math.cos(first) * 10 ** (-20 / (dof - 1)))
    half = (last - first) / 2
    area = half * float(_WEIGHTS @ np.cos(first + half * (_NODES + 1)) ** (dof - 1))
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(math.pi)
    return min(1.0, 2 * scale * area)
