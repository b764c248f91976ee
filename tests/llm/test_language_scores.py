import math
import re
from collections import Counter

import numpy as np
import pytest

from sparkworks.llm import language_scores as jobs
from sparkworks.llm.ngram_trie import Pointers

SCHEMA = "doc_id long, text string, held_out boolean"


def plain_scores(rows, order, prior):
    """Every text scored from dictionaries of counts."""
    texts = [[w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None] for _, text, _ in rows]
    counts = Counter(tuple(t[i:i + n]) for t, r in zip(texts, rows) if not r[2] for n in range(1, order + 1) for i in range(len(t) - n + 1))
    tokens, distinct = sum(c for g, c in counts.items() if len(g) == 1), sum(len(g) == 1 for g in counts)

    def chance(context, word):
        if not context:
            return (counts[word,] + 1) / (tokens + distinct + 1)
        if not counts[context]:
            return chance(context[1:], word)
        added = prior * counts[context] ** jobs.GROWTH
        return (counts[(*context, word)] + added * chance(context[1:], word)) / (counts[context] + added)

    return [(len(t), sum(counts[w,] > 0 for w in t), tokens, sum(math.log10(chance((), w)) for w in t),
             sum(math.log10(chance(tuple(t[max(0, i - order + 1):i]), w)) for i, w in enumerate(t))) for t in texts]


@pytest.mark.parametrize("order,lot,bucket", [(3, 2_000_000, 2_000_000), (3, 40, 90), (2, 7, 30), (1, 40, 90), (5, 100, 100)])
def test_scores_equal_plain_counts(spark, monkeypatch, order, lot, bucket):
    monkeypatch.setattr(jobs, "LOT_TOKENS", lot)
    monkeypatch.setattr(jobs, "BUCKET_TOKENS", bucket)
    rng = np.random.default_rng(order)
    words = ["the", "The", "cat", "sat", "on", "ä", "mat.", "x y", "dog", "ran"]
    rows = [(i, " ".join(rng.choice(words, rng.integers(0, 30))), bool(i % 3 == 0)) for i in range(40)]
    rows += [(40, None, False), (41, "", True), (42, " \n\t", False), (43, "unseen words only here", True), (44, "the " * 500, False), (44, "the " * 500, False)]
    got = jobs.score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), order).collect()
    want = sorted((r[0], r[2], *s) for r, s in zip(rows, plain_scores(rows, order, jobs.PRIOR)))
    assert len(got) == len(want)
    for g, (doc_id, held_out, n, known, tokens, base, score) in zip(sorted(got), want):
        assert (g.doc_id, g.held_out, g.n_tokens, g.n_known, g.train_tokens) == (doc_id, held_out, n, known, tokens)
        assert g.base_score == pytest.approx(base, abs=1e-9 * n)
        assert g.score == pytest.approx(score, abs=n / jobs.ORDER / 1000)  # codes are exact to half a step for each token


def test_pointers_return_starts():
    for sizes in ([], [0], [3], [0, 0, 5, 0, 1], np.random.default_rng(1).integers(0, 9, 1000), [70, 0, 200]):
        sizes = np.array(sizes, np.int64)
        starts = Pointers(sizes).start(np.arange(len(sizes) + 1))
        assert starts.tolist() == [0, *np.cumsum(sizes).tolist()]


def test_empty_table_null_ids_and_nothing_to_learn_from(spark):
    assert jobs.score_texts(spark.createDataFrame([], SCHEMA)).count() == 0
    (row,) = jobs.score_texts(spark.createDataFrame([(None, "a b", True)], SCHEMA).selectExpr("*", "1 as lot")).collect()
    assert row[:5] == (None, True, 3, 0, 0) and row.train_tokens == 0 and row.score == 0


def test_model_beats_single_words_on_unseen_texts(spark, sf001):
    sums = jobs.documents_by_likelihood(spark, sf001).where("held_out").groupBy().sum("score", "base_score").first()
    assert sums[0] > 0.9 * sums[1]
