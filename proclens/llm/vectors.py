"""Embedding vectors: which ones can be compared, packing them for Arrow, and spherical k-means."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def comparable(vector: str) -> Column:
    """True for vectors without null or non-finite components; false for null ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def unpacked(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """A list column as a matrix of doubles; short vectors end in zeros, long ones are cut at ``width``."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(sizes.max(initial=0)) if width is None else width
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out, fits = np.zeros((len(vectors), width)), column < width
    out[np.repeat(np.arange(len(vectors)), sizes)[fits], column[fits]] = values[fits]
    return out


def packed(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column of doubles."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(matrix, np.float64).ravel()))


def unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component is divided out first, so that no square over- or underflows."""
    matrix = matrix / np.maximum(np.abs(matrix).max(axis=1, keepdims=True, initial=0), 5e-324)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def spherical_means(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Up to ``count`` unit centres of unit vectors, by spherical k-means from evenly spaced starts."""
    centres = np.unique(vectors, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(count, len(centres))).astype(int)]
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        moved = np.linalg.norm(sums, axis=1) > 1e-9
        centres[moved] = unit(sums[moved])
    return centres
