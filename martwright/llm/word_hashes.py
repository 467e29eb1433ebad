"""Hashes of words and of word shingles for whole columns of text, with numpy over Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Documents are processed together up to about this many bytes, which keeps working arrays small.
BLOCK_BYTES = 1 << 20

_U = np.uint64
_BASE, _WORD_BASE = _U(0x9E3779B97F4A7C15), _U(0xD6E8FEB86659FD93)
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on all others."""
    x = x ^ _U(salt)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    p = np.full(n + 1, base, _U)
    p[0] = 1
    return np.cumprod(p, dtype=_U)


#: The value of each byte; in the second table, A-Z count as a-z.
_EXACT_BYTES = mix(np.arange(1, 257, dtype=_U), 0x5851F42D4C957F2D)
_BYTES = _EXACT_BYTES.copy()
_BYTES[65:91] = _BYTES[97:123]
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_UP, _DOWN = _powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of a string column as (first row, end row, bytes, row offsets in the bytes).

    A null text is empty.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def byte_sums(data: np.ndarray, values: np.ndarray = _EXACT_BYTES) -> np.ndarray:
    """Running polynomial sums over at most ``BLOCK_BYTES`` bytes, from which ``spread`` takes hashes."""
    total = np.zeros(len(data) + 1, _U)
    np.cumsum(values[data] * _UP[: len(data)], out=total[1:])
    return total


def spread(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of the bytes from ``first`` up to ``last``, the same wherever they lie."""
    return (sums[last] - sums[first]) * _DOWN[first] + (last - first).astype(_U)


def _short_text_words(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mix(spread(byte_sums(data, _BYTES), first, last))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of a block of texts, and each text's offsets among the words.

    Words are runs of bytes other than ASCII white space; they don't cross texts.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACES[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[filled] |= inside[1:-1][filled]
    before = filled[filled > 0] - 1
    ends[before] |= inside[1:-1][before]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    if len(data) <= BLOCK_BYTES:
        hashes = _short_text_words(data, first, last)
    else:  # one long text: as many words at a time as fit; a longer word is hashed in parts
        hashes = np.empty(len(first), _U)
        i = 0
        while i < len(first):
            j = max(i + 1, int(np.searchsorted(last, first[i] + BLOCK_BYTES, "right")))
            a, b = first[i], last[j - 1]
            if b - a <= BLOCK_BYTES:
                hashes[i:j] = _short_text_words(data[a:b], first[i:j] - a, last[i:j] - a)
            else:
                cuts = np.append(np.arange(a, b, BLOCK_BYTES), b)
                parts = [_short_text_words(data[x:y], np.array([0]), np.array([y - x]))[0] for x, y in zip(cuts, cuts[1:])]
                hashes[i] = mix(np.array(parts) * _powers(_WORD_BASE, len(parts))[1:]).sum()
            i = j
    return hashes, np.searchsorted(first, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    weights = _powers(_WORD_BASE, size)[:size]
    runs = np.zeros(max(0, len(hashes) - size + 1), _U)
    for k in range(size):
        runs += hashes[k : k + len(runs)] * weights[k]
    runs = mix(runs, size)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= size:
            own = np.sort(runs[a : b - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            yield mix((hashes[a:b] * weights[: b - a]).sum(keepdims=True), b - a)
        else:
            yield hashes[:0]
