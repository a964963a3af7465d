"""Vectors as whole numbers, so that scores and distances come out exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Components are held within this size, which keeps products of vectors exact.
LARGEST = 1 << 20


def whole_vectors(column: pa.Array, scale: int, dims: int | None = None
                  ) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of every component: (usable rows, a matrix of them).

    Rows without a vector, or with a null or non-finite component, are not usable.  With
    ``dims``, longer vectors are cut and shorter ones filled with zeros, so products with
    vectors of ``dims`` components come out as if the missing ones were zero; without it,
    the longest vector decides.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    n = len(lengths)
    width = dims if dims is not None else int(lengths.max(initial=0))
    usable = np.asarray(column.is_valid())
    with np.errstate(over="ignore", invalid="ignore"):
        whole = np.clip(np.floor(values * scale), -LARGEST, LARGEST)
    finite = np.isfinite(values)
    if n and width and (lengths == width).all():
        whole, finite = whole.reshape(n, width), finite.reshape(n, width)
        usable = usable & finite.all(axis=1)
        return usable, whole[usable]
    row = np.repeat(np.arange(n), lengths)
    usable[row[~finite]] = False
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix = np.zeros((n, width))
    held = finite & (place < width)
    matrix[row[held], place[held]] = whole[held]
    return usable, matrix[usable]


def vector_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix of whole numbers as a column of integer lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                    pa.array(matrix.ravel().astype(np.int32)))
