"""Word and word-run hashes of whole text columns, computed on their bytes.

Words are runs of bytes other than blank and the controls 09 to 0D, with A-Z in
lower case.  All texts of an Arrow batch are hashed together: a word's hash is
a polynomial over its bytes, summed in one pass and mixed, so equal words have
equal 64-bit hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTES_AT_ONCE = 1 << 18


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[[32, *range(9, 14)]] = 0
    return values


BYTE_VALUES = _byte_values()


_POWERS: dict[np.uint64, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64; kept for the next call."""
    if len(_POWERS.get(base, ())) < n:
        found = np.full(n, base, np.uint64)
        found[:1] = 1
        _POWERS[base] = np.multiply.accumulate(found)
    return _POWERS[base][:n] if n else np.empty(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last one ends."""
    raw = texts.cast(pa.large_binary())
    ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return data, ends - ends[0]


def bounded_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive texts with about a quarter of a megabyte each, or one longer text."""
    _, ends = text_bytes(texts)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + BYTES_AT_ONCE, "right")) - 1)
        yield at, stop - at
        at = stop


@dataclass
class Words:
    """Hashes of all words, and the first word of each text (one more entry for the end)."""
    hashes: np.ndarray
    bounds: np.ndarray


def word_hashes(texts: pa.Array) -> Words:
    """Hash the words of every text; texts must not be null."""
    data, ends = text_bytes(texts)
    values = BYTE_VALUES[data]
    inside = values != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    starts_of_texts = ends[:-1][np.diff(ends) > 0]
    opens[starts_of_texts] = inside[starts_of_texts]
    starts = np.flatnonzero(opens)
    bounds = np.searchsorted(starts, ends)
    if not len(starts):
        return Words(np.empty(0, np.uint64), bounds)
    sums = np.add.reduceat(values * powers(BASE, len(data)), starts)
    return Words(mix(sums * powers(INVERSE, len(data))[starts]), bounds)


def run_hashes(words: Words, length: int) -> Words:
    """Hashes of all runs of ``length`` words; a shorter text is one run as a whole."""
    sizes = np.diff(words.bounds)
    runs = np.where(sizes >= length, sizes - length + 1, np.minimum(sizes, 1))
    bounds = np.append(0, np.cumsum(runs))
    text = np.repeat(np.arange(len(sizes)), runs)
    first = words.bounds[text] + np.arange(bounds[-1]) - bounds[text]
    total = np.zeros(bounds[-1], np.uint64)
    for i in range(length):
        at = first + i
        inside = at < words.bounds[text + 1]
        part = words.hashes[np.minimum(at, max(len(words.hashes) - 1, 0))] if len(words.hashes) else total
        total = np.where(inside, mix(total * BASE + part + np.uint64(1)), total)
    return Words(total, bounds)


def distinct_per_text(runs: Words) -> Words:
    """Each text's distinct hashes in ascending order."""
    text = np.repeat(np.arange(len(runs.bounds) - 1), np.diff(runs.bounds))
    order = np.lexsort((runs.hashes, text))
    text, hashes = text[order], runs.hashes[order]
    keep = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[:len(text)]
    return Words(hashes[keep], np.append(0, np.cumsum(np.bincount(text[keep], minlength=len(runs.bounds) - 1))))


def run_sets(texts: pa.Array, length: int) -> Words:
    """Each text's distinct run hashes; only about a quarter of a megabyte of text is taken apart at once."""
    parts = [distinct_per_text(run_hashes(word_hashes(texts.slice(*part)), length)) for part in bounded_slices(texts)]
    return Words(np.concatenate([np.empty(0, np.uint64), *(part.hashes for part in parts)]),
                 np.append(0, np.cumsum(np.concatenate([np.empty(0, np.int64), *(np.diff(part.bounds) for part in parts)]))))
