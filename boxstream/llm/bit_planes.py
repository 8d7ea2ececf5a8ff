"""Exact sums of products of whole numbers, by counting the bits that columns share.

Every column of a table of non-negative numbers is cut into its binary digits.
One digit of all rows is a bit plane, packed into 64-bit words. The sum of
products of two columns is the number of common bits of each pair of their
planes, weighted by the digits' powers of two.
"""

from __future__ import annotations

import numpy as np

# Rows whose bit planes are compared at once, so that the planes stay in the cache.
ROWS = 1 << 13


def _planes(columns: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Bit planes of the columns, lowest digits first, as rows of 64-bit words; the last word ends in zeros."""
    which = np.repeat(np.arange(len(widths)), widths)
    digit = np.arange(len(which)) - np.repeat(np.cumsum(widths) - widths, widths)
    bits = np.empty((len(which), -(-columns.shape[0] // 64) * 8), np.uint8)
    for plane, (column, shift) in enumerate(zip(which, digit)):
        packed = np.packbits((columns[:, column] >> shift) & 1)
        bits[plane, : len(packed)] = packed
        bits[plane, len(packed) :] = 0
    return bits.view(np.uint64)


def cross_products(table: np.ndarray) -> np.ndarray:
    """The sum over all rows of table[:, i] * table[:, j] for every i and j, as exact Python integers.

    Each column is shifted by its smallest value first, which saves planes, and
    the shift is undone in the result.
    """
    n, d = table.shape
    if not n:
        return np.zeros((d, d), object)
    low = table.min(0)
    shifted = np.asfortranarray(table - low)
    widths = np.array([int(m).bit_length() for m in shifted.max(0)])
    total = int(widths.sum())
    common = np.zeros((total, total), np.int64)
    for first in range(0, n, ROWS):
        planes = _planes(shifted[first : first + ROWS], widths)
        for p in range(total):
            common[p, p:] += np.bitwise_count(planes[p] & planes[p:]).sum(1, dtype=np.uint32)
    common = common + np.triu(common, 1).T
    # Small numbers leave room for their weighted sums in 64 bits.
    most = int(widths.max(initial=0))
    kind = np.int64 if 2 * most + n.bit_length() < 63 else object
    weights = np.zeros((d, total), kind)
    for column, end in enumerate(np.cumsum(widths)):
        weights[column, end - widths[column] : end] = [1 << k for k in range(widths[column])]
    products = (weights @ common.astype(kind) @ weights.T).astype(object)
    sums = shifted.sum(0, dtype=object)
    least = low.astype(object)
    return products + np.outer(sums, least) + np.outer(least, sums) + n * np.outer(least, least)
