import random

import pytest
from pyspark.sql import functions as F

from sparkworks.llm import near_documents
from sparkworks.llm.near_documents import near_document_groups

SCHEMA = "doc_id long, text string"


def shingles(text):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def expected_groups(rows):
    """Every pair compared, then the smallest id reachable."""
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return {i: (len(sets[i]), group[i]) for i in ids}


def made_up_rows(seed, families=12, members=25):
    """Texts invented for this test: families of edited copies, a shared passage, odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7)))
    passage = [word() for _ in range(40)]
    rows = []
    for _ in range(families):
        base = [word() for _ in range(rng.choice([6, 30, 90, 300]))] + passage
        for _ in range(members):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 45))):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy) if rng.random() < 0.8 else "\t\n".join(copy).upper())
    rows += [None, "", " \n\t", None, "one two", "One  TWO", "one two three four five", "é à", "É à", "x" * 5000]
    rows += [" ".join(word() for _ in range(60)) for _ in range(40)]
    rng.shuffle(rows)
    return list(enumerate(rows, 5))


@pytest.mark.parametrize("seed,block", [(1, 4096), (2, 8)])
def test_groups_equal_brute_force(spark, monkeypatch, seed, block):
    monkeypatch.setattr(near_documents, "RUN_BLOCK", block)
    rows = made_up_rows(seed)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("digest", F.lit(1)).withColumn("leader", F.lit("x"))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_document_groups(frame).collect()}
    assert found == expected_groups(rows)


def test_empty_table(spark):
    assert near_document_groups(spark.createDataFrame([], SCHEMA)).collect() == []
