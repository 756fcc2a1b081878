"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: UTF-8 bytes of text held as arrays at once; a longer text is taken alone.
SLICE_BYTES = 4 << 20
_PRIME = np.uint64(0x100000001B3)
_BASIS = np.uint64(0xCBF29CE484222325)

#: Class of each byte: 1 letters (and all of non-ASCII), 2 digits, 3 marks, 0 white space.
CLASSES = np.full(256, 3, dtype=np.uint8)
CLASSES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
CLASSES[48:58] = 2
CLASSES[[0, 9, 10, 11, 12, 13, 32]] = 0
LETTERS = np.where(CLASSES == 1, 1, 0).astype(np.uint8)


def slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """``(first row, encoded texts)`` of consecutive rows, each slice of bounded size; null is empty."""
    first, held, size = 0, [], 0
    for n, text in enumerate(texts):
        data = (text.as_py() or "").encode("utf-8", "replace")
        if held and size + len(data) > SLICE_BYTES:
            yield first, held
            first, held, size = n, [], 0
        held.append(data)
        size += len(data)
    if held:
        yield first, held


class Words:
    """Runs of bytes of one class in a list of texts.

    ``row`` is the text each word belongs to, ``line`` numbers the lines over all
    texts, and ``start`` and ``length`` are places in ``data``.
    """

    def __init__(self, texts: list[bytes], classes: np.ndarray = CLASSES):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        kind = classes[self.data]
        change = np.flatnonzero(np.diff(kind, prepend=np.uint8(0)))
        stop = np.append(change[1:], self.data.size)
        word = kind[change] != 0
        self.start, self.length = change[word], (stop - change)[word]
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.row = np.searchsorted(ends, self.start, side="right")
        self.line = np.searchsorted(np.flatnonzero(self.data == 10), self.start)

    def hashes(self, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """64-bit hash of each word, and of its first n bytes for every n asked for (the word's own if shorter)."""
        value = np.full(self.start.size, _BASIS)
        short: dict[int, np.ndarray] = {}
        active, at = np.arange(self.start.size), 0
        while active.size:
            value[active] = (value[active] ^ self.data[self.start[active] + at]) * _PRIME
            at += 1
            if at in prefixes:
                short[at] = value.copy()
            active = active[self.length[active] > at]
        return value, {n: short.get(n, value) for n in prefixes}


def fold(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Bucket of each hash, from 0 to ``2 ** bits - 1``."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)
