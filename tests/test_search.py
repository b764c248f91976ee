"""Search of texts and word neighbours against plain Python, with lots small enough for several of them."""

import math
from collections import Counter

import pytest

from sparkworks.operators import text as operators
from sparkworks.plans import text


def test_best_texts_over_several_lots(spark, monkeypatch):
    monkeypatch.setattr(operators, "POSTINGS", 20)
    held = {i: Counter({w: 1 + (i * k) % 4 for k, w in enumerate("abcdef", 1) if (i + k) % (k + 1) or w == "a"}) for i in range(40)}
    postings = spark.createDataFrame([(i, w, n) for i, words in held.items() for w, n in words.items()], "id long, word string, occurrences long")
    searches = ["a", "b", "a b", "c d e", "a b c d e f", "a missing", "missing", "f"]
    found = operators.best_texts(spark.createDataFrame([(s,) for s in searches], "terms string"), postings, "id", 40, 3)
    got = {(r["terms"], r["rank"]): (r["id"], pytest.approx(r["score"], abs=2e-6)) for r in found.collect()}
    used, wanted = Counter(w for words in held.values() for w in words), {}
    for search in searches:
        words = search.split()
        score = {i: round(sum(own[w] * math.log(41 / (used[w] + 1)) for w in words), 6) for i, own in held.items() if all(w in own for w in words)}
        for rank, i in enumerate(sorted(score, key=lambda i: (-score[i], i))[:3], 1):
            wanted[search, rank] = (i, score[i])
    assert got == wanted


def test_texts_are_searched_by_numbers_of_words(spark, monkeypatch):
    stored, write = {}, operators.written
    monkeypatch.setattr(operators, "written", lambda frame, name: stored.setdefault(name, write(frame, name)))
    # A text without an id is never found, but counts among the texts with a word.
    postings = spark.createDataFrame([(1, "a", 2), (2, "a", 1), (2, "b", 1), (None, "a", 9), (3, "c", 1)], "id long, word string, occurrences long")
    searches = spark.createDataFrame([("a",), ("a b",), ("a missing",)], "terms string")
    found = operators.best_texts(searches, postings, "id", 9, 3).collect()
    a, b = math.log(10 / 4), math.log(10 / 2)
    assert {(r["terms"], r["rank"], r["id"]): r["score"] for r in found} == {
        ("a", 1, 1): pytest.approx(2 * a, abs=1e-6), ("a", 2, 2): pytest.approx(a, abs=1e-6), ("a b", 1, 2): pytest.approx(a + b, abs=1e-6)}
    assert dict(stored["searched-postings"].dtypes) == {"id": "bigint", "number": "bigint", "occurrences": "bigint"}


def test_neighbours_in_one_very_long_line(spark, tmp_path):
    words = [f"w{i * i % 97}" for i in range(20_000)]
    body = "Subject: made up for this test\n\n" + " ".join(words)
    spark.createDataFrame([(1, "t", "train", body)], "post_id long, topic string, split string, text string").write.parquet(str(tmp_path / "posts.parquet"))
    wanted = Counter((words[i], words[j]) for i in range(len(words)) for j in range(max(0, i - 2), min(len(words), i + 3)) if i != j)
    assert {(r["word"], r["neighbour"]): r["pairs"] for r in text.relative_frequency(spark, str(tmp_path)).collect()} == wanted
