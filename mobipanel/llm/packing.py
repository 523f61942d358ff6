"""Several numpy arrays as one binary value."""

from __future__ import annotations

import numpy as np


def pack(*arrays: np.ndarray) -> bytes:
    return np.array([a.nbytes for a in arrays], np.int64).tobytes() + b"".join(a.tobytes() for a in arrays)


def unpack(data: bytes, *types) -> list[np.ndarray]:
    """The arrays again, read-only, given their types."""
    sizes = np.frombuffer(data, np.int64, len(types))
    at, out = 8 * len(types), []
    for size, kind in zip(sizes, types, strict=True):
        out.append(np.frombuffer(data, kind, size // np.dtype(kind).itemsize, at))
        at += int(size)
    return out


def pack_sorted(keys: np.ndarray) -> np.ndarray:
    """Ascending 64-bit numbers as the bytes of their differences, all first
    bytes together, then all second ones: the last ones are mostly 0, which
    Spark's compression of shuffled data removes."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).ravel()


def unpack_sorted(data: np.ndarray) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(data.reshape(8, -1).T).view("<u8").ravel(), dtype=np.uint64)
