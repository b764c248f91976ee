import hashlib

import pytest

from sparkworks.llm import manifest as jobs

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(nodes):
    """The top of a tree over [(key, digest)] and each key's siblings on the way there."""
    level, proofs = [([k], d) for k, d in nodes], {k: [] for k, _ in nodes}
    while len(level) > 1:
        up = []
        for at in range(0, len(level), 16):
            run = level[at:at + 16]
            for i, (keys, _) in enumerate(run):
                for key in keys:
                    proofs[key] += [d for j, (_, d) in enumerate(run) if j != i]
            up.append(([k for keys, _ in run for k in keys], digest(*[d for _, d in run])))
        level = up
    return level[0][1], {k: "".join(p) for k, p in proofs.items()}


def plain_manifest(rows):
    sources = {}
    for row in sorted(rows, key=lambda r: r[0]):
        sources.setdefault(row[1], []).append((row[0], leaf(row)))
    trees = {s: plain_tree(nodes) for s, nodes in sources.items()}
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    root, tops = plain_tree([(s, trees[s][0]) for s in order])
    return {(s, k): (d, trees[s][0], root, digest(trees[s][1][k] + tops[s])) for s, nodes in sources.items() for k, d in nodes}


@pytest.mark.parametrize("few", [4096, 2])
def test_manifest_equals_plain_trees(spark, monkeypatch, few):
    monkeypatch.setattr(jobs, "FEW", few)  # 2: word counts are summed over several levels
    sizes = {None: 17, "": 1, "a": 16, "B": 300, "ä": 33, "\U0001F600": 2, "￿": 5}
    rows = [(i * 977 - 60_000, s, None if i % 7 == 0 else "en", i, None if i % 11 == 0 else f"Text {s} {i}")
            for s, n in sizes.items() for i in range(n)]
    rows += [(i * 64 + 63, "s%02d" % i, "en", i, "x") for i in range(20)] + [((1 << 63) - 1, "a", "en", 1, "last"), (-(1 << 63), "a", "en", 1, "first")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    copy = docs.selectExpr("doc_id", "source", "lang", "n_chars", "if(doc_id % 3 = 0, lower(text), text) as text", "1 as leaf")
    want = plain_manifest(rows)
    got = jobs.check_copy(docs, copy).collect()
    assert len(got) == len(rows) == len(want)
    found = {(r.leaf, r.doc_id): r for r in got}
    for row in rows:
        digest_, subroot, root, proof = want[row[1], row[0]]
        r = found[digest_, row[0]]
        assert (r.subroot, r.root, r.proof_sha256) == (subroot, root, proof)
        same = row[4] is None or row[0] % 3 != 0 or row[4] == row[4].lower()
        assert r.verified == same and (r.folded_root == root) == same


def test_odd_rows(spark):
    rows = [(1, "a", "en", 3, "one"), (1, "a", "en", 3, "one"), (2, "a", "en", 3, "two"), (2, "a", "en", 4, "more"), (None, "a", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in jobs.check_copy(docs, docs.where("text is null or text <> 'more'")).collect()}
    assert len(got) == 3
    assert got[1].leaf == leaf(rows[0]) and got[1].verified
    assert got[2].leaf == digest(*sorted([leaf(rows[2]), leaf(rows[3])])) and not got[2].verified
    assert got[None].leaf == leaf(rows[4]) and got[None].root is None and not got[None].verified


def test_missing_in_copy_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "en", 3, "one")], SCHEMA)
    (row,) = jobs.check_copy(docs, docs.limit(0)).collect()
    assert row.leaf == row.subroot and row.root == row.leaf and row.folded_root is None and not row.verified
    assert jobs.check_copy(docs.limit(0), docs).count() == 0
