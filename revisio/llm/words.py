"""Hashes of the words of a text, taken for all words at once.

A word's hash is a polynomial over its bytes modulo 2**64. Running sums over the whole
text give the hash of every word as a difference of two sums, so that the cost is a few
array operations a text and not a Python step a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
PIECE = 1 << 16

# What a byte stands for: blank space, part of a word, or another mark. Bytes of 128 and
# more belong to letters outside ASCII.
BLANK, WORD, MARK = 0, 1, 2
IN_WORDS = np.full(256, MARK, dtype=np.uint8)
IN_WORDS[[*b"0123456789_", *range(65, 91), *range(97, 123), *range(128, 256)]] = WORD
IN_WORDS[[9, 10, 11, 12, 13, 32]] = BLANK
BETWEEN_BLANKS = np.where(IN_WORDS == BLANK, BLANK, WORD).astype(np.uint8)

_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(BASE, PIECE), _powers(INVERSE, PIECE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(data: np.ndarray, kinds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Offset, bytes and kinds of stretches of about ``PIECE`` bytes that end where no word is cut."""
    at = 0
    while at < len(data):
        size = PIECE
        while True:
            part = data[at : at + size]
            kind = kinds[part]
            if at + size >= len(data):
                break
            blanks = np.flatnonzero(kind == BLANK)
            if len(blanks):
                part, kind = part[: blanks[-1] + 1], kind[: blanks[-1] + 1]
                break
            size *= 2
        yield at, part, kind
        at += len(part)


def hashed_words(
    text: bytes, kinds: np.ndarray, beginnings: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hash, start and end of every word or run of marks in ``text``, in order.

    ``kinds`` says what each byte is. A to Z count as a to z. The last value holds, for
    each length in ``beginnings``, the hashes of the first bytes of all longer words.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    hashes, starts, ends, firsts = [], [], [], [[] for _ in beginnings]
    for offset, part, kind in _pieces(data, kinds):
        up, down = (_UP, _DOWN) if len(part) <= PIECE else (_powers(BASE, len(part)), _powers(INVERSE, len(part)))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[part] * up[: len(part)], out=sums[1:])
        edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
        start = np.concatenate([[0], edges])
        end = np.concatenate([edges, [len(part)]])
        kept = kind[start] != BLANK
        start, end = start[kept], end[kept]
        hashes.append(mix((sums[end] - sums[start]) * down[start]))
        starts.append(start + offset)
        ends.append(end + offset)
        for n, found in zip(beginnings, firsts, strict=True):
            long = start[end - start > n]
            found.append(mix((sums[long + n] - sums[long]) * down[long] + np.uint64(n)))
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), [np.empty(0, np.uint64)] * len(firsts)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends), [np.concatenate(f) for f in firsts]


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x
