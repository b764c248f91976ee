"""Word shingles of whole texts as 64-bit hashes, computed in numpy inside tasks.

A text is read as UTF-8 bytes: A-Z are lower-cased, words are runs of characters other than
space and the ASCII control characters 9 to 13.  A text's set holds the hashes of its distinct
five-word shingles; a text with fewer words has its whole word sequence as one shingle, a text
without words (or a null text) has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
BLOCK = 1 << 20  # bytes hashed at a time; cut only at white space, so words stay whole

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BASE = 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, np.uint64(base))
    powers[0] = 1
    return np.cumprod(powers)


_UP = _powers(_BASE, 4096)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 4096)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (one round of a multiply-shift finaliser)."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per run of bytes: a polynomial over them, from differences of a running sum."""
    global _UP, _DOWN
    if len(codes) >= len(_UP):
        size = 2 * len(codes)
        _UP, _DOWN = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    running = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * _UP[:len(codes)], out=running[1:])
    return mix((running[ends] - running[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64) * _ODD)


def word_edges(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a block start and end."""
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = _IN_WORD[codes]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def blocks(raw: bytes) -> Iterator[np.ndarray]:
    """The bytes of a text in blocks that end with a word."""
    start = 0
    while start < len(raw):
        end = start + BLOCK
        while end < len(raw) and _IN_WORD[raw[end]]:
            end += 1
        yield np.frombuffer(raw, np.uint8, min(end, len(raw)) - start, start)
        start = end


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of every word of a text, in order."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower()
    found = [run_hashes(codes, *word_edges(codes)) for codes in blocks(raw)]
    return found[0] if len(found) == 1 else np.concatenate(found or [np.empty(0, np.uint64)])


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of one text."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    total = np.full(count, np.uint64(size))
    for k in range(size):
        total = mix(total * _ODD + hashes[k:k + count])
    total.sort()
    return total[np.concatenate(([True], total[1:] != total[:-1]))]


def jaccard(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted sets."""
    both = np.concatenate((a, b))
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common, len(both) - common
