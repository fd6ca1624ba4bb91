"""Number arrays as compact binary values.

Rows that carry thousands of numbers cost far less to shuffle than a row per
number.  Bytes of equal significance are stored together, so leading zeros and
repeated values compress well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_CODEC = pa.Codec("zstd", compression_level=1)


def squeeze(values: np.ndarray) -> bytes:
    """Type code, length and compressed byte planes of a one-dimensional array."""
    values = np.ascontiguousarray(values)
    head = f"{values.dtype.str},{len(values)};".encode()
    if not len(values):
        return head
    # NumPy copies a transposed array much faster into an array than into bytes.
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return head + _CODEC.compress(planes, asbytes=True)


def expand(blob: bytes) -> np.ndarray:
    """The array of a :func:`squeeze` value."""
    head, _, body = bytes(blob).partition(b";")
    kind, _, n = head.decode().partition(",")
    dtype, n = np.dtype(kind), int(n)
    if not n:
        return np.empty(0, dtype)
    planes = np.frombuffer(_CODEC.decompress(body, decompressed_size=n * dtype.itemsize, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(dtype.itemsize, n).T).view(dtype).reshape(n)


def squeeze_sorted(values: np.ndarray) -> bytes:
    """As :func:`squeeze`, for ascending unsigned integers: stores their steps."""
    return squeeze(np.diff(values, prepend=values.dtype.type(0)))


def expand_sorted(blob: bytes) -> np.ndarray:
    steps = expand(blob)
    return np.cumsum(steps, dtype=steps.dtype)
