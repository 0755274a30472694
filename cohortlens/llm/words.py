"""Hash the words of many texts at once.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``; A-Z count as
a-z.  All texts of an Arrow array are hashed together in one pass over their
UTF-8 bytes, so a task never builds a Python string per word.  Word hashes are
64-bit and the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute

WHITE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 18

_BASE = 0x5851F42D4C957F2D  # odd, and 5 modulo 8, so powers differ in all but two low bits
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(WHITE)] = False
#: Bytes of words without punctuation: letters, digits and everything beyond ASCII.
LETTERS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_CODES = np.random.Generator(np.random.PCG64(1)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2)
_CODES += np.uint64(1)
_CODES[65:91] = _CODES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """One-to-one scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class _Powers:
    """Powers of the base and of its inverse, for positions up to the longest chunk seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def at_least(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and where each text begins and ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of about ``size`` bytes of text each; a longer text is a slice of its own."""
    sizes = np.cumsum(np.append(0, np.nan_to_num(compute.binary_length(texts).to_numpy(False))))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + size, "right")) - 1)
        yield texts.slice(at, to - at)
        at = to


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each longest run of true bytes begins and ends; no run crosses from one text to the next."""
    n = len(inside)
    padded = np.zeros(n + 2, bool)
    padded[1:-1] = inside
    starts = padded[1:-1] & ~padded[:-2]
    ends = padded[1:-1] & ~padded[2:]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    starts[cuts] = padded[cuts + 1]
    ends[cuts - 1] = padded[cuts]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_spans(raw: np.ndarray, first: np.ndarray, last: np.ndarray,
               ending_bytes: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the bytes from ``first`` to ``last``, and of each span's last ``ending_bytes`` bytes if wanted."""
    n = len(raw)
    up, down = _Powers.at_least(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[raw] * up[:n], out=sums[1:])
    tail = np.maximum(first, last - ending_bytes)
    endings = mix((sums[last] - sums[tail]) * down[tail]) if ending_bytes else first[:0]
    return mix((sums[last] - sums[first]) * down[first]), endings


def strings(raw: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The bytes from ``first`` to ``last`` as strings, A-Z as a-z."""
    ends = np.append(0, np.cumsum(last - first))
    data = raw[np.arange(ends[-1]) + np.repeat(first - ends[:-1], last - first)]
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))


def hash_words(texts: pa.Array, word_bytes: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): text i has the words ``hashes[bounds[i]:bounds[i + 1]]``, in order.

    A null text counts as empty; an empty text has no words.  ``word_bytes`` says
    for each byte value whether it is part of words.
    """
    return hash_words_and_endings(texts, word_bytes)[:2]


def hash_words_and_endings(texts: pa.Array, word_bytes: np.ndarray = _IS_WORD,
                           ending_bytes: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``hash_words`` with a hash of the last ``ending_bytes`` bytes of every word."""
    raw, offsets = bytes_of(texts)
    first, last = spans(word_bytes[raw], offsets)
    hashes, endings = hash_spans(raw, first, last, ending_bytes)
    return hashes, np.searchsorted(first, offsets), endings
