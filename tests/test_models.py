"""Model jobs at sf0.01 against the quality bars their purposes set."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkworks.operators.isotonic import isotonic_fit
from sparkworks.plans import points, ratings, text
from sparkworks.sources.tables import current_ratings


def _acc(df, a, b):
    return df.agg(F.avg((F.col(a) == F.col(b)).cast("double"))).first()[0]


def test_classifiers_on_points(spark, sf001):
    assert _acc(points.logistic_regression(spark, sf001), "flag", "predicted") >= 0.95
    assert _acc(points.linear_svm(spark, sf001), "flag", "predicted") >= 0.95
    assert _acc(points.neural_classifier(spark, sf001), "flag", "predicted") >= 0.9
    probs = points.logistic_regression(spark, sf001).agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_tree_models(spark, sf001):
    rows = {r["model"]: r for r in points.tree_classifiers(spark, sf001).collect()}
    assert set(rows) == {"tree", "forest", "boosted"}
    for r in rows.values():
        assert r["accuracy"] >= 0.85 and r["depth"] <= 5 and r["nodes"] > 0


def test_regression_tree_beats_the_mean(spark, sf001):
    df = points.regression_tree(spark, sf001)
    r = df.agg(F.avg((F.col("label") - F.col("prediction")) ** 2).alias("mse"), F.var_pop("label").alias("var"),
               F.count_distinct("prediction").alias("k")).first()
    assert r["mse"] < r["var"] and r["k"] <= 32


def plain_isotonic(rows):
    """The fit at each x as the largest over starts of the smallest over ends of the mean between."""
    xs = sorted({x for x, _ in rows})
    sums = np.array([sum(y for x, y in rows if x == v) for v in xs])
    counts = np.array([sum(x == v for x, _ in rows) for v in xs])
    return {v: max(min(sums[j:k].sum() / counts[j:k].sum() for k in range(i + 1, len(xs) + 1)) for j in range(i + 1)) for i, v in enumerate(xs)}


@pytest.mark.parametrize("slope", [-1, 0, 0.2, 30])
def test_isotonic_fit_over_ranges(spark, slope):
    rng = np.random.default_rng(3)
    rows = [(float(rng.integers(0, 45)), None) for _ in range(90)]
    rows = [(x, slope * x + float(rng.normal() * 9)) for x, _ in rows]
    frame = spark.createDataFrame([*rows, (None, 1.0), (3.0, None), (-5.5, None)], "x double, y double")
    want = plain_isotonic(rows)
    got = isotonic_fit(frame, "x", "y", ranges=6).collect()
    assert len(got) == len(rows) + 3
    assert all(r.fitted is None if r.x is None or r.y is None else abs(r.fitted - want[r.x]) < 1e-9 for r in got)


def test_isotonic_fit_is_monotone(spark, sf001):
    rows = sorted((r["x"], r["fitted"]) for r in points.isotonic_fit(spark, sf001).collect())
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(rows, rows[1:]))


def test_kmeans_assigns_nearest_centre_with_good_cost(spark, sf001):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    df = points.kmeans(spark, sf001)
    cost = df.agg(F.sum("distance")).first()[0]
    data = spark.read.parquet(f"{sf001}/points.parquet").where("features IS NOT NULL") \
        .withColumn("fv", array_to_vector("features"))
    best = min(KMeans(featuresCol="fv", k=4, maxIter=20, seed=s).fit(data).summary.trainingCost for s in range(10))
    assert cost <= best * 1.01
    assert df.where(F.col("cluster").between(0, 3)).count() == df.count()


def test_linear_regression_gd_and_ols(spark, sf001):
    gd = {(r["kind"], r["dim"]): r["value"] for r in points.linear_regression_gd(spark, sf001).collect()}
    assert len(gd) == 9 and math.isfinite(gd[("mse", None)])
    ols = points.linear_regression_ols(spark, sf001)
    assert ols.where("kind = 'coef'").count() == 9


def test_svd_reconstruction_and_pca_shape(spark, sf001):
    import numpy as np
    rows = points.svd(spark, sf001).collect()
    s = next(r["values"] for r in rows if r["kind"] == "s")
    v = np.array([r["values"] for r in sorted((r for r in rows if r["kind"] == "v"), key=lambda r: r["row"])])
    assert s[0] >= s[1] >= s[2] > 0
    assert np.allclose(v.T @ v, np.eye(3), atol=1e-8)
    assert all(len(r["projected"]) == 2 for r in points.pca(spark, sf001).limit(20).collect())


def test_als_error_beats_product_means(spark, sf001):
    scored = ratings.als_rating_error(spark, sf001)
    mse = scored.agg(F.avg((F.col("rating") - F.col("prediction")) ** 2)).first()[0]
    cur = current_ratings(spark, sf001)
    means = cur.groupBy("product_id").agg(F.avg("rating").alias("m"))
    baseline = cur.join(means, "product_id").agg(F.avg((F.col("rating") - F.col("m")) ** 2)).first()[0]
    assert mse < 0.5 and mse < baseline


def test_als_recommendations_ordered(spark, sf001):
    recs = ratings.als_recommend(spark, sf001).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["score"]))
    for items in by_user.values():
        scores = [s for _, s in sorted(items)]
        assert all(a >= b for a, b in zip(scores, scores[1:])) and len(scores) <= 10


def test_text_classifiers(spark, sf001):
    assert _acc(text.multinomial_regression(spark, sf001), "topic", "predicted") >= 0.5
    assert _acc(text.topic_naive_bayes(spark, sf001), "topic", "predicted") > 0.1
    spam = text.spam_classifier(spark, sf001)
    r = spam.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= r[0] and r[1] <= 1.0


def test_word2vec_similarities_descend(spark, sf001):
    rows = sorted(text.word2vec_synonyms(spark, sf001).collect(), key=lambda r: r["rank"])
    assert len(rows) == 40
    sims = [r["similarity"] for r in rows]
    assert all(-1 <= s <= 1 for s in sims) and all(a >= b for a, b in zip(sims, sims[1:]))


def test_topic_job_equals_a_plain_loop(spark, sf0001):
    from collections import Counter, defaultdict
    from math import log

    from sparkworks.operators.text import tokens
    posts = text.post_bodies(spark, sf0001).select("post_id", "topic", "split", tokens(F.lower("body")).alias("words")).collect()
    words, sizes = defaultdict(Counter), Counter()
    for p in posts:
        if p["split"] == "train" and p["topic"] is not None:
            sizes[p["topic"]] += 1
            words[p["topic"]].update(p["words"] or [])
    vocabulary = set().union(*words.values())

    def score(topic, found):
        norm = sum(words[topic].values()) + len(vocabulary)
        return log(sizes[topic] / sum(sizes.values())) + sum(log((words[topic][w] + 1) / norm) for w in found if w in vocabulary)

    want = {p["post_id"]: {t: score(t, p["words"] or []) for t in sizes} for p in posts if p["split"] == "test"}
    got = {r["post_id"]: r["predicted"] for r in text.topic_naive_bayes(spark, sf0001).collect()}
    assert got.keys() == want.keys() and want
    assert all(want[i][t] >= max(want[i].values()) - 1e-9 for i, t in got.items())
