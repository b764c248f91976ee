import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkworks.llm import near_vectors
from sparkworks.llm.near_vectors import near_vector_groups

SCHEMA = "vec_id long, label int, embedding array<float>"


def brute_force(rows):
    usable = {i: (l, np.array(v, float) / np.linalg.norm(np.array(v, float))) for i, l, v in rows
              if l is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    ids = sorted(usable)
    near = {i: {j for j in ids if j != i and usable[i][0] == usable[j][0] and len(usable[i][1]) == len(usable[j][1])
                and usable[i][1] @ usable[j][1] >= 0.93} for i in ids}
    found = {}
    for i, _, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        found[i] = (len(near.get(i, ())), min(seen), min(seen) == i)
    return found


@pytest.mark.parametrize("block,centres", [(1500, 1024), (20, 1024), (1500, 2)])
def test_links_equal_brute_force(spark, monkeypatch, block, centres):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    monkeypatch.setattr(near_vectors, "CELL", 50)
    monkeypatch.setattr(near_vectors, "MOST_CENTRES", centres)  # 2: two levels of cells
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(150):
        base, label = rng.normal(size=32), int(rng.integers(3))
        rows += [(label, (base + rng.normal(size=32) * rng.choice([0, 0.1, 0.25])).astype(np.float32).tolist()) for _ in range(rng.integers(1, 9))]
    rows += [(None, rows[0][1]), (1, None), (1, []), (1, [0.0] * 32), (1, [None] * 32), (1, [float("nan")] * 32),
             (1, [float("inf")] + [1.0] * 31), (2, [1.0, 2.0]), (2, [2.0, 4.1]), (2, [3e38] * 32), (2, [1.0] * 32)]
    rows = [(i, *r) for i, r in zip(rng.permutation(len(rows)).tolist(), rows)]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("links", F.lit("clash")).withColumn("cell", F.lit(1))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vector_groups(frame).collect()}
    expected = brute_force(rows)
    links = sum(n for n, _, _ in expected.values())
    assert found.keys() == expected.keys()
    assert sum(min(found[i][0], expected[i][0]) for i in found) >= 0.99 * links
    assert all(found[i][0] <= expected[i][0] for i in found)
    assert sum(found[i] == expected[i] for i in found) >= 0.98 * len(found)


def test_empty_table(spark):
    assert near_vector_groups(spark.createDataFrame([], SCHEMA)).collect() == []
