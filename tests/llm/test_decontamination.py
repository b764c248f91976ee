import random
from collections import Counter

from pyspark.sql import functions as F

from sparkworks.llm.decontamination import contaminated_passages

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def shingles(words, size):
    return Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def brute_force(docs, items):
    """Every window of every document against every item."""
    found = {}
    for d, text in docs:
        words = (text or "").lower().split()
        for i, item in items:
            wanted = (item or "").lower().split()
            size = min(5, len(wanted))
            if not size:
                continue
            theirs = shingles(wanted, size)
            for start in range(max(1, len(words))):
                own = shingles(words[start:start + len(wanted)], size)
                share = (own & theirs).total() / max(1, (own | theirs).total())
                if share >= 0.8:
                    found[d, i] = max(found.get((d, i), 0), share)
    return found


def test_passages_equal_brute_force(spark):
    """Texts invented for this test: items inside prose, whole, edited at the edge or in the middle."""
    rng = random.Random(4)
    prose = lambda n: ["".join(rng.choice("abcdef") for _ in range(rng.randint(1, 6))) for _ in range(n)]
    items = [(i, " ".join(prose(n))) for i, n in enumerate([15, 40, 59, 40, 7, 5, 3, 1])]
    items += [(8, None), (9, "  "), (10, "a b a b a b a b a b a b a b a b a b a b"), (11, items[1][1])]
    docs = []
    for _, item in items[:8] + items[10:11]:
        for edit in range(5):
            words = item.split()
            if edit == 1 and len(words) > 12:
                words[0] = "changed"
            if edit == 2:
                words[len(words) // 2] = "changed"
            if edit == 3:
                words = [w.upper() for w in words]
            before = [] if edit == 4 else prose(rng.randint(0, 60))
            docs.append(" ".join(before + words) + "\n" + "\t".join(prose(rng.randint(0, 60))))
    docs += [None, "", " \n ", " ".join(prose(500))]
    docs = list(enumerate(docs))
    frame = spark.createDataFrame(docs, DOCS).withColumn("item_id", F.lit(-1)).withColumn("hash", F.lit("clash")).repartition(4)
    rows = contaminated_passages(frame, spark.createDataFrame(items, ITEMS).withColumn("doc_id", F.lit(0))).collect()
    found = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in rows}
    assert len(rows) == len(found)
    assert found == {k: round(v, 9) for k, v in brute_force(docs, items).items()}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], DOCS), spark.createDataFrame([(1, "a b")], ITEMS)
    assert contaminated_passages(docs.limit(0), items).collect() == []
    assert contaminated_passages(docs, items.limit(0)).collect() == []
