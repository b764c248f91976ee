import numpy as np

from sparkworks.operators.recommend import cross_validated
from sparkworks.plans.ratings import cross_validate_recommender


def test_unseen_ratings_are_predicted_better_than_by_the_mean(spark, sf001):
    rows = cross_validate_recommender(spark, sf001).toPandas()
    sizes = rows.groupby("fold").size()
    assert sizes.index.tolist() == [0, 1, 2, 3, 4] and sizes.max() - sizes.min() <= 1
    assert np.isfinite(rows.prediction).all() and not rows.duplicated(["user_id", "product_id"]).any()
    means = [rows.rating[rows.fold != f].mean() for f in range(5)]
    plain = (rows.rating - np.array(means)[rows.fold]) ** 2
    assert ((rows.rating - rows.prediction) ** 2).mean() < 0.97 * plain.mean()


def test_a_fold_does_not_see_its_own_ratings(spark):
    rng = np.random.default_rng(1)
    rows = [(int(u), int(p), float(rng.integers(1, 6)), int(rng.integers(2))) for u in range(12) for p in rng.permutation(9)[:5]]
    rows += [(99, 99, 5.0, 0)]  # known to no other fold
    schema = "user_id long, product_id long, rating double, fold int"
    one = {(r.user_id, r.product_id): r for r in cross_validated(spark.createDataFrame(rows, schema), 2).collect()}
    changed = [(u, p, 6 - r if f == 0 else r, f) for u, p, r, f in rows]
    two = {(r.user_id, r.product_id): r for r in cross_validated(spark.createDataFrame(changed, schema), 2).collect()}
    first = [k for k, r in one.items() if r.fold == 0]
    assert all(abs(one[k].prediction - two[k].prediction) < 1e-6 for k in first)
    assert np.isfinite(one[99, 99].prediction)


def test_a_single_fold_has_nothing_to_learn_from(spark):
    rows = cross_validated(spark.createDataFrame([(1, 1, 3.0, 0)], "user_id long, product_id long, rating double, fold int"), 1).collect()
    assert rows[0].prediction == 0
