"""Compressed columns that travel as one value of a row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", 3).compress(data, asbytes=True)


def unpack(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)


def pack_numbers(values: np.ndarray) -> bytes:
    """Pack unsigned 32-bit integers; first bytes, second bytes and so on lie together, as they are alike."""
    return pack(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack_numbers(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(unpack(packed), np.uint8).reshape(4, -1).T).view("<u4").ravel()
