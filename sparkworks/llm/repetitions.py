"""Stretches of text that repeat themselves, found while reading the words once from left to right.

Every completed block of 2, 4, 8, ... words that starts at a multiple of its size has a catcher.  Each
appended word compares the suffix it completes with the two blocks that lie between two and four
block sizes back.  A match at distance p is followed to both sides as far as words p apart stay the
same; if that covers two periods, a square is found, and all squares of one stretch merge into one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.llm.shingles import blocks, mix, run_hashes, word_edges

LEAST_WORDS = 12            # a run is at least this long, and at least two periods
LOT = 1 << 18               # bytes of texts that are read together

_ODD = np.uint64(0x9E3779B97F4A7C15)
_PRIMES = (2147483647, 2147483629)

RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class Stretches:
    """Compares stretches of one word sequence by checksums, whatever their length."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.sums, self.powers = [], []
        for prime in _PRIMES:
            powers = np.ones(1, np.int64)
            while len(powers) < self.size + 1:
                powers = np.concatenate([powers, powers * (int(powers[-1]) * 1_000_003 % prime) % prime])
            values = (words % np.uint64(prime)).astype(np.int64) * powers[:self.size] % prime
            self.sums.append(np.concatenate([[0], np.cumsum(values)]))
            self.powers.append(powers)

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches of this length from a and from b (later than a) are equal."""
        equal = np.ones(len(a), bool)
        for prime, sums, powers in zip(_PRIMES, self.sums, self.powers):
            equal &= (sums[a + length] - sums[a]) % prime * powers[b - a] % prime == (sums[b + length] - sums[b]) % prime
        return equal

    def reach(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """For how many words from a and b on (or before them) the two stay equal."""
        low, high = np.zeros(len(a), np.int64), (self.size - b if forward else a).copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.same(a, b, middle) if forward else self.same(a - middle, b - middle, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low


def _covered(first: np.ndarray, last: np.ndarray, period: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which matches only repeat a known run: they lie in it, a multiple of its period apart."""
    if not len(runs):
        return np.zeros(len(first), bool)
    ends = np.maximum.accumulate(runs[:, 1])
    furthest = np.maximum.accumulate(np.where(runs[:, 1] == ends, np.arange(len(runs)), 0))
    at = np.searchsorted(runs[:, 0], first, "right") - 1
    run = runs[furthest[np.maximum(at, 0)]]
    return (at >= 0) & (run[:, 1] >= last) & (period % run[:, 2] == 0)


def find_runs(words: np.ndarray, longest: int | None = None, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, end, smallest period) of all runs in a sequence of word hashes, by start and period.

    ``longest`` bounds the length of a run where it is known, such as that of the longest text."""
    runs, stretches = np.empty((0, 3), np.int64), None
    longest = min(longest or len(words), len(words))
    suffix, size = words, 1
    while 2 * size - 1 <= longest // 2 and len(suffix) > size:
        suffix, size = mix(suffix[:-size] * _ODD + suffix[size:]), size * 2  # hashes of all stretches of this size
        nearest = 1 if size == 2 else 2 * size - 1
        starts = np.arange(nearest, len(suffix))
        block = (starts - nearest) // size * size
        found = []
        for _ in range(3 if size == 2 else 2):
            hit = np.flatnonzero((suffix[starts] == suffix[np.maximum(block, 0)]) & (block >= 0))
            found.append(np.stack([block[hit], starts[hit]], axis=1))
            block = block - size
        a, b = np.concatenate(found).T
        new = (b - a < 4 * size - 1) & ~_covered(a, b + size, b - a, runs)
        a, b = a[new], b[new]
        if not len(a):
            continue
        stretches = stretches or Stretches(words)
        start, end = a - stretches.reach(a, b, False), b + stretches.reach(a, b, True)
        run = end - start >= np.maximum(least, 2 * (b - a))
        runs = np.concatenate([runs, np.stack([start, end, b - a], axis=1)[run]])
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _read_lot(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Runs of some texts: how many each has, their word numbers, and every text without its repetitions."""
    raw = b"\n".join(texts) + b"\n"
    edges, hashes, before = [], [], 0
    for codes in blocks(raw):
        starts, ends = word_edges(codes)
        hashes.append(run_hashes(codes, starts, ends))
        edges.append(np.stack([starts, ends]) + before)
        before += len(codes)
    starts, ends = np.concatenate(edges, axis=1)
    borders = np.cumsum([0] + [len(t) + 1 for t in texts])
    first = np.searchsorted(starts, borders)  # each text's first word
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    # Words of different texts never count as equal.
    runs = find_runs(mix(np.concatenate(hashes) + (text.astype(np.uint64) + np.uint64(1)) * _ODD), int(np.diff(first).max()))
    owner = text[runs[:, 0]]

    dropped = np.zeros(len(starts) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    kept = np.cumsum(dropped)[:-1] == 0
    inside = np.zeros(len(raw) + 1, np.int8)
    inside[starts[kept]] += 1
    inside[ends[kept] + 1] -= 1  # with the white space behind the word
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    codes = np.frombuffer(raw, np.uint8).copy()
    codes[ends[kept]] = 32
    places = np.concatenate([[0], np.cumsum(inside)])[borders]
    joined = codes[inside].tobytes()
    collapsed = [joined[a:max(a, b - 1)] for a, b in zip(places[:-1].tolist(), places[1:].tolist())]
    runs = np.stack([runs[:, 0] - first[owner], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return np.bincount(owner, minlength=len(texts)), runs, collapsed


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """One row (doc_id, runs, collapsed) per row of ``docs`` (doc_id, text).

    Words are what stands between white space.  ``runs`` lists the start (word number from 0), length
    and smallest period of every stretch that repeats itself over at least twelve words and two
    periods; ``collapsed`` is the text with one period of each, its words joined by single spaces.
    Null, empty and blank texts have no runs and an empty ``collapsed``.  Repeated rows are judged one
    by one, other columns are ignored, and an empty table gives no rows."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            at = 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and (end == at or size + len(texts[end]) <= LOT):
                    size += len(texts[end])
                    end += 1
                counts, runs, collapsed = _read_lot(texts[at:end])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(column) for column in runs.T], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:end], lists, pa.array(collapsed, pa.binary()).view(pa.string())],
                    ["doc_id", "runs", "collapsed"])
                at = end

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(read, RUNS)


def repetition_digests(docs: DataFrame) -> DataFrame:
    """The longest run of every document, with checksums of all its runs and of its collapsed text.

    The longest run is the first of those with the greatest length (then that with the smallest
    period); its columns are null where there is none."""
    run = F.array_min(F.transform("runs", lambda r: F.struct(-r.length, r.start, r.period, r.length.alias("length"))))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return repeated_stretches(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), run.start.alias("start"), run.length.alias("length"),
        run.period.alias("period"), F.floor(1000 * run.length / run.period).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
