"""Recommendation: matrix factorisation (ALS) and item-based co-occurrence.

ALS needs 32-bit integer ids; ids are mapped to a dense range through a
global index over the distinct ids and mapped back after scoring.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.relational import top_n_per_group, with_row_index
from sparkworks.session import shared_root, work_path, written


def cooccurrence_similarity(prefs: DataFrame, user: str, item: str) -> DataFrame:
    """Similarity n_ij / sqrt(n_i * n_j) for item pairs (a < b) preferred by the same users.

    Pairs are formed by joining each user's preferred items with themselves;
    AQE splits the partitions of users with many items, and the pair counts
    are combined map-side before the shuffle on (a, b).
    """
    p = prefs.select(user, item).distinct()
    n = p.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
    a = p.select(user, F.col(item).alias("product_a"))
    b = p.select(user, F.col(item).alias("product_b"))
    pairs = (a.join(b, user).where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("co_users")))
    na = n.select(F.col(item).alias("product_a"), F.col("_n").alias("_na"))
    nb = n.select(F.col(item).alias("product_b"), F.col("_n").alias("_nb"))
    return (pairs.join(na, "product_a").join(nb, "product_b")
            .select("product_a", "product_b", "co_users",
                    (F.col("co_users") / F.sqrt(F.col("_na").cast("double") * F.col("_nb"))).alias("similarity")))


def item_based_scores(sims: DataFrame, prefs: DataFrame, rated: DataFrame, neighbours: int, n: int) -> DataFrame:
    """Score items a user has not rated by similarity-weighted preferences.

    Each item keeps its ``neighbours`` most similar items; a user's score for
    item j sums similarity(i, j) * rating(u, i) over preferred items i that
    keep j.  Already rated items are removed with an anti-join.
    """
    both = sims.select(F.col("product_a").alias("i"), F.col("product_b").alias("j"), F.col("similarity").alias("s")) \
        .unionByName(sims.select(F.col("product_b").alias("i"), F.col("product_a").alias("j"),
                                 F.col("similarity").alias("s")))
    nearest = top_n_per_group(both, ["i"], [F.col("s").desc(), F.col("j").asc()], neighbours, "_r").drop("_r")
    contrib = (prefs.select("user_id", F.col("product_id").alias("i"), "rating")
               .join(nearest, "i")
               .select("user_id", F.col("j").alias("product_id"), (F.col("s") * F.col("rating")).alias("_c")))
    unseen = contrib.join(rated.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")
    scores = unseen.groupBy("user_id", "product_id").agg(F.sum("_c").alias("score"))
    # Scores are sums of products in no fixed order; rounding the ranking key
    # to 9 decimals lets mathematically equal scores tie (then the smaller id wins).
    top = top_n_per_group(scores, ["user_id"], [F.round("score", 9).desc(), F.col("product_id").asc()], n)
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "product_id", "score")


def dense_ids(df: DataFrame, col: str, name: str) -> DataFrame:
    """Map each distinct value of ``col`` to a dense int in 0..k-1 (a global index)."""
    ids = with_row_index(df.select(col).distinct(), [col], name=name)
    return ids.select(F.col(name).cast("int").alias(name), col)


def _als(rank: int = 10, iters: int = 20, reg: float = 0.01, seed: int = 42) -> ALS:
    return ALS(rank=rank, maxIter=iters, regParam=reg, userCol="_u", itemCol="_p", ratingCol="rating",
               seed=seed, coldStartStrategy="nan", checkpointInterval=5)


def _fit_saved(ratings: DataFrame):
    """Fit ALS on dense ids, save the model and reload it; returns (model, user map, item map, data)."""
    spark = ratings.sparkSession
    shared_root(spark)  # ALS checkpoints its factor lineage below the shared folder
    users = dense_ids(ratings, "user_id", "_u")
    items = dense_ids(ratings, "product_id", "_p")
    data = ratings.join(users, "user_id").join(items, "product_id")
    model = _als().fit(data)
    path = work_path(spark, "als-model")
    model.write().save(path)
    return ALSModel.load(path), users, items, data


def als_fit_predict(ratings: DataFrame) -> DataFrame:
    """Train on (user_id, product_id, rating) and predict every training pair back."""
    model, _, _, data = _fit_saved(ratings)
    scored = model.transform(data)
    return scored.select("user_id", "product_id", "rating", F.col("prediction").cast("double").alias("prediction"))


def cross_validated(ratings: DataFrame, folds: int, shrink: float = 5.0) -> DataFrame:
    """Predict the ratings of each fold by a factorisation of the other folds.

    ``ratings`` has user_id, product_id, rating and fold.  The mean of the other folds, moved by what the
    product and the user usually add to it, is the prediction for what those folds can't tell; the
    factors explain the rest.  Users and products with few ratings stay close to the mean, unknown
    ones at it, so every prediction is finite."""
    shared_root(ratings.sparkSession)
    data = written(ratings.join(dense_ids(ratings, "user_id", "_u"), "user_id").join(dense_ids(ratings, "product_id", "_p"), "product_id"), "rated")
    kept = [*ratings.columns, "prediction"]

    def usual(rows: DataFrame, key: str, name: str) -> DataFrame:
        return rows.groupBy(key).agg((F.sum("left") / (F.count("*") + shrink)).alias(name))

    predicted = []
    for fold in range(folds):
        others = data.where(F.col("fold") != fold)
        mean = others.agg(F.avg("rating")).first()[0]
        if mean is None:  # everything lies in this fold: there is nothing to learn from
            predicted.append(data.where(F.col("fold") == fold).withColumn("prediction", F.lit(0.0)).select(*kept))
            continue
        others = others.withColumn("left", F.col("rating") - mean)
        by_product = usual(others, "_p", "product_adds")
        others = others.join(by_product, "_p").withColumn("left", F.col("left") - F.col("product_adds"))
        by_user = usual(others, "_u", "user_adds")
        others = written(others.join(by_user, "_u").select("_u", "_p", (F.col("left") - F.col("user_adds")).alias("rating")), "fold-rest")
        model = _als(rank=5, iters=10, reg=0.2).fit(others)
        told = model.transform(data.where(F.col("fold") == fold)).join(by_product, "_p", "left").join(by_user, "_u", "left")
        factors = F.nanvl(F.col("prediction").cast("double"), F.lit(0.0))
        base = mean + F.coalesce("product_adds", F.lit(0.0)) + F.coalesce("user_adds", F.lit(0.0))
        predicted.append(written(told.withColumn("prediction", base + factors).select(*kept), "fold-predictions"))
    return reduce(DataFrame.unionByName, predicted)


def als_top_n(ratings: DataFrame, n: int) -> DataFrame:
    """Each user's ``n`` best items by predicted score, rated items included."""
    model, users, items, _ = _fit_saved(ratings)
    recs = model.recommendForAllUsers(n).select("_u", F.posexplode("recommendations").alias("_pos", "_rec"))
    flat = recs.select("_u", (F.col("_pos") + 1).alias("_pos"), F.col("_rec._p").alias("_p"),
                       F.col("_rec.rating").cast("double").alias("score"))
    named = flat.join(users, "_u").join(items, "_p")
    # Re-rank so that equal scores go to the smaller product id.
    top = top_n_per_group(named, ["user_id"], [F.col("score").desc(), F.col("product_id").asc()], n)
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "product_id", "score")
