"""Vectorised views of text columns: UTF-8 buffers, character classes and
hashes of all substrings of interest in one pass over an Arrow array.

These helpers run inside Spark tasks on one Arrow batch at a time. They never
loop over characters in Python.
"""

from __future__ import annotations

from functools import lru_cache
import unicodedata

import numpy as np
import pyarrow as pa

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3

# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class (letter, number, white space, other) of every code point."""
    classes = np.zeros(0x110000, np.uint8)
    major = {"L": LETTER, "N": NUMBER}
    for code in range(0x32400):
        classes[code] = major.get(unicodedata.category(chr(code))[0], OTHER)
    classes[WHITE_SPACE] = SPACE
    return classes


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offset of each text
    (one more than there are texts). Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def code_points(data: np.ndarray) -> np.ndarray:
    """The code points of UTF-8 bytes."""
    return np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that all bits depend on all."""
    values = values ^ (values >> np.uint64(32))
    for _ in range(2):
        values *= np.uint64(0xD6E8FEB86659FD93)
        values ^= values >> np.uint64(32)
    return values


def _prefix_sums(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(1 << max(16, int(len(units)).bit_length()))
    prefix = np.zeros(len(units) + 1, np.uint64)
    np.cumsum((units.astype(np.uint64) + np.uint64(1)) * up[:len(units)], out=prefix[1:])
    return prefix, down


def span_hashes(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of units[start:end] for each span, equal for equal content.

    Prefix sums of a polynomial give every span in constant time. ``units``
    are bytes, code points or hashes of words.
    """
    prefix, down = _prefix_sums(units)
    return mix((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """The same hash of units[i:i + size] for every i."""
    prefix, down = _prefix_sums(units)
    n = max(len(units) - size + 1, 0)
    return mix((prefix[size:size + n] - prefix[:n]) * down[:n] + np.uint64(size))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of arange(start, start + length) for each pair."""
    total = int(lengths.sum())
    shift = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - shift, lengths)


def word_spans(classes: np.ndarray, text_starts: np.ndarray, keep) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of characters for which ``keep`` holds,
    never reaching from one text into the next."""
    inside = np.zeros(len(classes) + 2, bool)
    inside[1:-1] = keep(classes)
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = text_starts[(text_starts > 0) & (text_starts < len(classes))]
    first[cuts] |= inside[1:-1][cuts]
    last[cuts - 1] |= inside[1:-1][cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def blocks(offsets: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Consecutive ranges of texts of at most ``most`` bytes, or one text each."""
    out, first = [], 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        out.append((first, last))
        first = last
    return out
