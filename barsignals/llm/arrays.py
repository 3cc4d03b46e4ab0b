"""Packed arrays in binary columns, and batches cut where a key ends."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard

_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()


def pack(values: np.ndarray) -> bytes:
    """An array as compressed byte planes, which keeps small numbers small."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return _COMPRESSOR.compress(planes.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(_DECOMPRESSOR.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def whole_keys(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Frames of a partition sorted by ``key``, cut anew so that no key spans two of them."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = frame[key].iloc[-1]
        if held and held[-1][key].iloc[0] == last:
            held.append(frame)
            continue
        frame = pd.concat([*held, frame])
        ready = frame[key].to_numpy() != last
        if ready.any():
            yield frame[ready]
        held = [frame[~ready]]
    if held:
        yield pd.concat(held)
