"""Hashes of the words of many texts at once, straight from Arrow's string buffers.

A word is a run of bytes other than space and ``\\x09-\\x0D``; ASCII capitals count as small letters. Every word gets a
64-bit hash computed with NumPy over blocks of bytes, so memory is bounded by a block and eight bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: close inputs give unrelated outputs."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


# A random-looking odd number for every byte, capitals sharing that of the small letter.
_VALUE = mix((np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES) + 1).astype(np.uint64) * _FACTOR) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP = _powers(0xD6E8FEB86659FD93, BLOCK_BYTES + 1)
_DOWN = _powers(pow(0xD6E8FEB86659FD93, -1, 1 << 64), BLOCK_BYTES + 1)


def _block_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of every word of one block."""
    solid = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], solid, [False])).astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    # A polynomial over the bytes of each word: differences of one running sum, shifted back to the word's start.
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[data] * _UP[: len(data)], out=total[1:])
    return start, mix((total[end] - total[start]) * _DOWN[start] + (end - start).astype(np.uint64))


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position and hash of each word of one text, block by block; a word longer than a block combines the hashes of its parts."""
    starts, out, at = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.uint64)], 0
    while at < len(data):
        stop = min(at + BLOCK_BYTES, len(data))
        if stop < len(data):
            spaces = np.flatnonzero(_SPACE[data[at:stop]])
            if len(spaces):
                stop = at + int(spaces[-1]) + 1
            else:
                parts, end = [], at
                while end < len(data) and not _SPACE[data[end]]:
                    run = data[end : end + BLOCK_BYTES]
                    spaces = np.flatnonzero(_SPACE[run])
                    run = run[: spaces[0]] if len(spaces) else run
                    parts.append(_block_words(run)[1][0])
                    end += len(run)
                word = np.zeros(1, dtype=np.uint64)
                for part in parts:
                    word = mix(word * _FACTOR + part)
                starts.append(np.array([at]))
                out.append(word)
                at = end
                continue
        start, hashes = _block_words(data[at:stop])
        starts.append(start + at)
        out.append(hashes)
        at = stop
    return np.concatenate(starts), np.concatenate(out)


def text_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of a string array, without copying; a null has none."""
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    valid = texts.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(texts)):
        yield raw[bounds[i] : bounds[i + 1]] if valid[i] else raw[:0]


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text of a string array, the hashes of its words in order; none for a null."""
    for data in text_bytes(texts):
        yield words(data)[1]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words as ascending 64-bit hashes; a shorter text is one run of all its words."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    run = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        run = mix(run * _FACTOR + words[i : i + n])
    return np.unique(run)
