"""Words of many texts at once, as places in one byte string.

A word is a run of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_KEPT = (string.ascii_lowercase + string.digits).encode()
#: What each byte becomes: letters in lower case, all that separates words a space.
_CLEAN = bytes(b if b > 127 or b in _KEPT else b + 32 if chr(b) in string.ascii_uppercase else 32 for b in range(256))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batches, cut where ``column`` passes ``max_bytes``; a longer value stands alone or ends a slice."""
    for batch in batches:
        size = np.cumsum(np.asarray(pc.binary_length(batch[column])).astype(np.int64)) // max_bytes
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(size)) + 1, [batch.num_rows]])
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield batch.slice(int(a), int(b - a))


def cleaned(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts in one string of words and spaces, and where each text's part of it ends.

    Every text is closed by a space, so no word reaches into the next text.
    """
    nothing, space = pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary())
    closed = pc.binary_join_element_wise(texts.cast(pa.large_binary()), nothing, space)
    at = np.frombuffer(closed.buffers()[1], np.int64)[closed.offset : closed.offset + len(closed) + 1]
    return closed.buffers()[2][int(at[0]) : int(at[-1])].to_pybytes().translate(_CLEAN), at[1:] - at[0]


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a cleaned string starts and stops."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = np.frombuffer(data, np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]
