"""Vectors in an Arrow column of lists, as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def finite_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose vector holds finite numbers only, and those vectors as doubles.

    Null vectors and vectors with null or non-finite components are left out.
    Shorter vectors end in zeros up to the length of the longest.
    """
    sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    lengths = np.maximum(sizes, 0)
    row = np.repeat(np.arange(len(sizes)), lengths)
    good = sizes >= 0
    good[row[~np.isfinite(flat)]] = False
    table = np.zeros((len(sizes), int(lengths[good].max(initial=0))))
    keep = good[row]
    table[row[keep], (np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths))[keep]] = flat[keep]
    return np.flatnonzero(good), table[good]


def vector_lists(vectors: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Rows of a table of numbers as an Arrow column of lists."""
    ends = np.arange(len(vectors) + 1, dtype=np.int32) * np.int32(vectors.shape[1])
    return pa.ListArray.from_arrays(ends, pa.array(vectors.ravel()).cast(kind))
