"""ProbMinHash signatures and the probability Jaccard similarity of weighted sets.

The probability Jaccard similarity of two weight vectors ``x`` and ``y`` is
``sum over i of 1 / sum over j of max(x_j / x_i, y_j / y_i)``.  It ignores the
overall scale of the weights and is the plain Jaccard similarity when all
weights of a set are equal.

For a signature, every element of a set starts a Poisson process whose rate
is its weight.  Each arrival picks one signature component at random, and a
component keeps the element that reached it first.  Two sets agree in a
component with a probability equal to their similarity.  Once every component
has been reached, an element whose next arrival is later than all of them is
finished, so most elements stop after their first arrival.
"""

from __future__ import annotations

import numpy as np

from rivulet.llm.text_blocks import mix

_STEP = np.uint64(0xD1342543DE82EF95)


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, size: int) -> np.ndarray:
    """Signatures of ``n`` sets as an ``n x size`` array; a set without elements gets zeros.

    ``elements`` holds the hash of each element, ``owner`` the number of its set.
    """
    first = np.full(n * size, np.inf)
    out = np.zeros(n * size, np.uint64)
    stream, time = elements.copy(), np.zeros(len(elements))
    while len(elements):
        stream = mix(stream + _STEP)
        uniform = ((stream >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
        time = time - np.log(uniform) / weights
        slot = owner * size + (mix(stream ^ _STEP) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        out[slot[won]] = elements[won]
        alive = time < first.reshape(n, size).max(axis=1)[owner]
        elements, weights, owner, stream, time = (x[alive] for x in (elements, weights, owner, stream, time))
    return out.reshape(n, size)


def similarity(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """Exact probability Jaccard similarity of two sets with sorted elements ``a``, ``b`` and weights ``x``, ``y``."""
    shared, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(shared):
        return 0.0
    p, q = x[i], y[j]
    only_x, only_y = x.sum() - p.sum(), y.sum() - q.sum()
    order = np.argsort(q / p, kind="stable")
    p, q = p[order], q[order]
    ratio = q / p
    until = np.searchsorted(ratio, ratio, side="right")
    below, above = np.append(0, np.cumsum(p))[until], q.sum() - np.append(0, np.cumsum(q))[until]
    return float(np.sum(1 / ((only_x + below) / p + (only_y + above) / q)))
