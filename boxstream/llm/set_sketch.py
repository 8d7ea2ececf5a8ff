"""SetSketch registers: mergeable summaries of sets that keep their similarity.

Every element draws one exponentially distributed number per register. A
register keeps the smallest one, rounded to a grid of exponentially spaced
values and cut off at both ends, in two bytes. Sketches of two sets merge by
taking the larger register values.

The finer the grid, the rarer unrelated sets agree in a register by chance: at
a base of 1.01 one register in 400 does.
"""

from __future__ import annotations

import numpy as np

BASE = 1.01
RATE = 20.0
REGISTERS = 125
_FACTORS = np.random.default_rng(8).integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sketch_sets(elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Registers of many sets: elements[starts[i]:starts[i + 1]] are the hashes of set i.

    No set may be empty. The smallest exponential number comes from the
    smallest uniform one, so only minima are turned into register values.
    """
    out = np.empty((len(starts), REGISTERS), np.int16)
    for j, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(elements * factor, starts)
        exponential = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 1e-15)) / RATE
        out[:, j] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 32767)
    return out


def joint_similarity(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of sketched sets of known sizes.

    How many registers are larger on the left, larger on the right and equal
    follows a trinomial distribution that depends on the similarity; the
    likelihood is evaluated on a grid of similarities.
    """
    larger = (left > right).sum(1)[:, None]
    smaller = (left < right).sum(1)[:, None]
    equal = left.shape[1] - larger - smaller
    u = (left_size / (left_size + right_size))[:, None]
    v = 1 - u
    most = np.minimum(u / v, v / u)
    similarity = most * np.linspace(0, 1, 201)[None, :]

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)

    more, less = chance(u - v * similarity), chance(v - u * similarity)
    likelihood = np.zeros_like(similarity)
    for count, p in ((larger, more), (smaller, less), (equal, 1 - more - less)):
        likelihood += count * np.log(np.maximum(p, 1e-12))
    return np.take_along_axis(similarity, likelihood.argmax(1)[:, None], 1)[:, 0]
