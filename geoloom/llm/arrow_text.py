"""Array access to the bytes and words of Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from geoloom.llm.text import BLANKS

_IS_BLANK = np.isin(np.arange(256), [ord(c) for c in BLANKS])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def column_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column end to end, and where each row
    ends."""
    bounds = np.frombuffer(array.buffers()[1], np.int32, len(array) + 1, 4 * array.offset)
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, (bounds[1:] - bounds[0]).astype(np.int64)


def slices(batch: pa.RecordBatch, column: int, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``size`` bytes of text; a longer text is
    alone."""
    ends = column_bytes(batch.column(column))[1]
    first = 0
    while first < len(ends):
        base = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, base + size, "right")))
        yield batch.slice(first, last - first)
        first = last


def lower_words(array: pa.Array, apart: np.ndarray = _IS_BLANK) -> tuple[pa.Array, np.ndarray]:
    """The words of all rows with A-Z in lower case, and how many each row
    has.  Words are runs of bytes other than those that ``apart`` marks: ASCII
    white space, unless given."""
    data, ends = column_bytes(array)
    solid = ~apart[data]
    new_row = np.zeros(len(data) + 1, bool)
    new_row[ends] = True
    new_row[0] = True
    starts = np.flatnonzero(solid & (new_row[:-1] | np.append(True, ~solid[:-1])[:len(solid)]))
    kept = np.append(0, np.cumsum(solid))
    offsets = np.append(kept[starts], kept[-1]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[solid]]))
    return words, np.diff(np.searchsorted(starts, ends), prepend=0)
