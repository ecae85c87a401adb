"""Hashes of all words of many texts at once, as NumPy arrays.

A word's hash is a polynomial in its bytes, read off a running sum over the joined
texts, so no word ever becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
VALUES = np.random.Generator(np.random.PCG64(5)).integers(0, 2 ** 64, 256, dtype=np.uint64)
# Bytes inside a word: all but blank and ASCII control spaces; or letters, digits,
# underscore and everything beyond ASCII.
_ALL = np.arange(256)
UNSPACED = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
LETTERS = np.array([chr(b).isalnum() or b == 0x5F or b >= 0x80 for b in range(256)])


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


UP, DOWN = powers(BASE, 2 * BLOCK), powers(pow(BASE, -1, 1 << 64), 2 * BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: Iterable[str | None], inside: np.ndarray = LETTERS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and for each text where its words end.

    With LETTERS all letters count as lower case, with UNSPACED only A-Z do. A null text
    has no words.
    """
    lower = inside is LETTERS
    raw = [((t or "").lower() if lower else t or "").encode("utf-8", "surrogatepass") for t in texts]
    joined = b"\n" + b"\n".join(raw) + b"\n"
    buffer = np.frombuffer(joined if lower else joined.lower(), np.uint8)
    hashes, starts, a = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while a < len(buffer) - 1:
        # A block begins and ends at a separator, wherever the next one is.
        b = min(a + BLOCK, len(buffer) - 1)
        while inside[buffer[b]]:
            stop = np.flatnonzero(~inside[buffer[b:b + 4096]])
            b += int(stop[0]) if len(stop) else 4096
        part = buffer[a:b + 1]
        up, down = (UP, DOWN) if len(part) <= len(UP) else (
            powers(BASE, len(part)), powers(pow(BASE, -1, 1 << 64), len(part)))
        edges = np.flatnonzero(np.diff(inside[part]))
        first, last = edges[::2], edges[1::2]
        total = np.cumsum(VALUES[part] * up[:len(part)], dtype=np.uint64)
        hashes.append(mix((total[last] - total[first]) * down[first]))
        starts.append(first + a)
        a = b
    ends = np.cumsum([len(r) + 1 for r in raw], dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends)


def in_chunks(texts: Iterable[str | None], inside: np.ndarray = LETTERS,
              size: int = 1 << 22) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``word_hashes`` of consecutive texts, about ``size`` characters at a time, each with
    the position of its first text."""
    waiting, chars, first = [], 0, 0
    for n, text in enumerate(texts, 1):
        waiting.append(text)
        chars += len(text or "")
        if chars >= size:
            yield first, *word_hashes(waiting, inside)
            waiting, chars, first = [], 0, n
    if waiting:
        yield first, *word_hashes(waiting, inside)
