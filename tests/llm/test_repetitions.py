import hashlib

import numpy as np
import pytest

from sparkworks.llm.repetitions import find_runs, repeated_stretches, repetition_digests


def plain_runs(words, least=12):
    """Runs by trying every period at every word."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            if words[i] != words[i + period]:
                i += 1
                continue
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period), period)
    return sorted((s, p, e) for (s, e), p in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_equal_plain_search(letters):
    rng = np.random.default_rng(letters)
    for size in [0, 1, 11, 12, 13, 60, 200]:
        for _ in range(25):
            words = rng.integers(0, letters, size)
            if size > 50:  # plant a repetition
                period, at = rng.integers(1, 20), rng.integers(0, 20)
                words[at:at + 40] = np.resize(words[at:at + period], 40)
            values = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(99)
            assert [(s, p, e) for s, e, p in find_runs(values).tolist()] == plain_runs(words.tolist())


def test_texts_with_nulls_repeats_and_long_ones(spark):
    # Texts made up for this test.
    song = "la di da " * 5 + "end"
    long = "x " * 300_000
    rows = [(1, song), (1, song), (2, None), (3, ""), (4, " \t\n"), (5, "one\ttwo\n\nthree"), (6, long),
            (7, "é ü " * 12), (8, "A a " * 5), (None, "b " * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text as runs", "1 as start")
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in repeated_stretches(docs).collect())
    assert got == [(0, [(0, 12, 1)], "b"), (1, [(0, 15, 3)], "la di da end"), (1, [(0, 15, 3)], "la di da end"), (2, [], ""), (3, [], ""),
                   (4, [], ""), (5, [], "one two three"), (6, [(0, 300_000, 1)], "x"), (7, [(0, 12, 1)], "é ü"),
                   (8, [], "A a A a A a A a A a")]


def test_digests(spark):
    text = "a b " * 6 + "stop " + "c d e " * 4 + "end"
    row, empty = sorted(repetition_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect())
    assert row[:6] == (1, 2, 0, 12, 2, 6000)
    assert row.runs_sha256 == hashlib.sha256(b"0,12,2\n13,12,3\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"a b stop c d e end").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert empty[1:] == (0, None, None, None, None, nothing, nothing)


def test_empty_table(spark):
    assert repetition_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
