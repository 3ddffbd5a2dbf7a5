"""Vectors of floats as integer matrices, for operators that must be exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def integer_rows(column: pa.ListArray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors, and floor(``scale`` * x) of their components.

    A vector is left out if it is null or holds a null or non-finite component,
    or one so large that sums of products would leave 64 bits. Shorter vectors
    are filled up with zeros, which changes no product or distance.
    """
    sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = np.maximum(sizes, 0)
    flat = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    with np.errstate(invalid="ignore", over="ignore"):
        whole = np.floor(flat * scale)
        fits = np.abs(whole) < 2.0**30 / np.sqrt(max(1, lengths.max(initial=0)))  # false for NaN
    owner = np.repeat(np.arange(len(column)), lengths)
    usable = (sizes >= 0) & (np.bincount(owner[~fits], minlength=len(column)) == 0)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(column), int(lengths.max(initial=0))), np.int32)
    out[owner[fits], place[fits]] = whole[fits]
    return np.flatnonzero(usable), out[usable]


def widened(rows: np.ndarray, width: int) -> np.ndarray:
    """The matrix with zero columns added up to ``width``."""
    return rows if rows.shape[1] >= width else np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
