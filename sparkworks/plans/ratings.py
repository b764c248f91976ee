"""Jobs over explicit product ratings: summaries, splits, recommendation.

A user may rate a product several times; the *current* rating of a
(user, product) pair is the latest one, ties to the larger rating.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.relational import attach_one_row, top_n_per_group, with_row_index
from sparkworks.sources.tables import current_ratings, current_transactions, read_table

log = logging.getLogger(__name__)

RATING_COLUMNS = ["user_id", "product_id", "rating", "rated_at"]

CURRENT_RATINGS_CTE = """
current_r AS (
  SELECT * FROM ratings
  QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY rated_at DESC, rating DESC NULLS LAST) = 1
),
cur AS (SELECT * FROM current_r WHERE rating IS NOT NULL)"""


def mean_rating_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters and mean current rating per product, with the catalogue title."""
    cur = current_ratings(spark, data_dir)
    stats = cur.groupBy("product_id").agg(F.count(F.lit(1)).alias("raters"), F.avg("rating").alias("mean_rating"))
    titles = read_table(spark, data_dir, "products", ["product_id", "title"])
    return stats.join(titles, "product_id", "left").select("product_id", "title", "raters", "mean_rating")


MEAN_RATING_BY_PRODUCT_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT c.product_id, p.title, count(*) AS raters, avg(c.rating) AS mean_rating
FROM cur c LEFT JOIN products p USING (product_id) GROUP BY c.product_id, p.title
"""


def top_ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's three highest current ratings, ties to later rating time, then smaller product."""
    cur = current_ratings(spark, data_dir)
    top = top_n_per_group(cur, ["user_id"],
                          [F.col("rating").desc(), F.col("rated_at").desc(), F.col("product_id").asc()], 3)
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "product_id", "rating")


TOP_RATINGS_PER_USER_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
r AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, rated_at DESC, product_id) AS INTEGER) AS rank,
             product_id, rating FROM cur)
SELECT * FROM r WHERE rank <= 3
"""


def rating_kfold_split(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five contiguous folds over the ratings in a fixed total order."""
    ratings = read_table(spark, data_dir, "ratings", RATING_COLUMNS)
    order = [F.col("rated_at").asc_nulls_first(), F.col("user_id").asc_nulls_first(),
             F.col("product_id").asc_nulls_first(), F.col("rating").asc_nulls_first()]
    indexed = with_row_index(ratings, order, name="_idx")
    sized = attach_one_row(indexed, indexed.agg(F.count(F.lit(1)).alias("_n")))
    fold = F.floor(F.col("_idx") * k / F.col("_n")).cast("int")
    return sized.select(*RATING_COLUMNS, fold.alias("fold"))


RATING_KFOLD_SPLIT_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY rated_at NULLS FIRST, user_id NULLS FIRST, product_id NULLS FIRST,
                                        rating NULLS FIRST) - 1 AS idx, count(*) OVER () AS n FROM ratings)
SELECT user_id, product_id, rating, rated_at, CAST(floor(idx * 5 / n) AS INTEGER) AS fold FROM r
"""


def rating_holdout_per_user(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10,
                            max_test: int = 100000) -> DataFrame:
    """Mark each user's ratings ``start..stop`` (in time order) as test, up to a global cap.

    Only the first ``stop`` rows of each user are numbered (a per-group limit
    applied before the shuffle); candidates get a global index in
    (user, number) order for the cap; every other row is train.
    """
    ratings = read_table(spark, data_dir, "ratings", RATING_COLUMNS)
    order = [F.col("rated_at").asc(), F.col("product_id").asc(), F.col("rating").asc_nulls_first()]
    head = top_n_per_group(ratings, ["user_id"], order, stop, rank_name="_no")
    candidates = head.where(F.col("_no") >= start)
    if max_test > 0:
        indexed = with_row_index(candidates, ["user_id", "_no"], name="_ci")
        marked = indexed.select(*RATING_COLUMNS, F.when(F.col("_ci") < max_test, "test").otherwise("train").alias("set"))
    else:
        marked = candidates.select(*RATING_COLUMNS, F.lit("train").alias("set"))
    rest = ratings.exceptAll(candidates.select(*RATING_COLUMNS)).withColumn("set", F.lit("train"))
    return marked.unionByName(rest)


RATING_HOLDOUT_PER_USER_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, product_id, rating NULLS FIRST) AS no FROM ratings),
c AS (SELECT *, row_number() OVER (ORDER BY user_id, no) AS ci FROM n WHERE no BETWEEN 1 AND 10)
SELECT n.user_id, n.product_id, n.rating, n.rated_at,
       CASE WHEN c.ci IS NOT NULL AND c.ci <= 100000 THEN 'test' ELSE 'train' END AS set
FROM n LEFT JOIN c ON n.user_id = c.user_id AND n.no = c.no
"""


def custom_mean_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per user through a user-defined mergeable (sum, count) aggregate."""
    from sparkworks.functions.aggregates import mergeable_mean
    ratings = read_table(spark, data_dir, "ratings", ["user_id", "rating"])
    return mergeable_mean(ratings, "user_id", "rating")


CUSTOM_MEAN_AGGREGATE_SQL = """
SELECT user_id, count(rating) AS count, CASE WHEN count(rating) = 0 THEN NULL ELSE sum(rating) / count(rating) END AS mean
FROM ratings GROUP BY user_id
"""


def rating_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test per product: ratings of even-numbered versus odd-numbered users."""
    from sparkworks.operators.stats import welch_t_test
    cur = current_ratings(spark, data_dir).withColumn("_even", (F.col("user_id") % 2) == 0)
    return welch_t_test(cur, "product_id", "_even", "rating")


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence similarity n_ij / sqrt(n_i n_j) of products preferred by the same users."""
    from sparkworks.operators.recommend import cooccurrence_similarity
    prefs = current_ratings(spark, data_dir).where("rating >= 4").select("user_id", "product_id")
    return cooccurrence_similarity(prefs, "user_id", "product_id")


ITEM_SIMILARITY_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
p AS (SELECT user_id, product_id FROM cur WHERE rating >= 4),
n AS (SELECT product_id, count(*) AS n FROM p GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS co_users
          FROM p a JOIN p b ON a.user_id = b.user_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, co_users, co_users / sqrt(na.n * nb.n) AS similarity
FROM pairs JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""


def item_recommend(spark: SparkSession, data_dir: str, neighbours: int = 20, n: int = 30) -> DataFrame:
    """Item-based recommendations from the 20 nearest neighbours of each preferred product."""
    from sparkworks.operators.recommend import cooccurrence_similarity, item_based_scores
    cur = current_ratings(spark, data_dir)
    prefs = cur.where("rating >= 4").select("user_id", "product_id", "rating")
    sims = cooccurrence_similarity(prefs.select("user_id", "product_id"), "user_id", "product_id")
    # Any rating row of a pair, whatever its value, marks the product as already rated.
    rated = read_table(spark, data_dir, "ratings", ["user_id", "product_id"]).distinct()
    return item_based_scores(sims, prefs, rated, neighbours, n)


ITEM_RECOMMEND_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
p AS (SELECT user_id, product_id, rating FROM cur WHERE rating >= 4),
n AS (SELECT product_id, count(*) AS n FROM p GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS co_users
          FROM p a JOIN p b ON a.user_id = b.user_id AND a.product_id < b.product_id GROUP BY 1, 2),
sim AS (SELECT product_a, product_b, co_users / sqrt(na.n * nb.n) AS s
        FROM pairs JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b),
both_dir AS (SELECT product_a AS i, product_b AS j, s FROM sim UNION ALL SELECT product_b, product_a, s FROM sim),
nb AS (SELECT * FROM both_dir QUALIFY row_number() OVER (PARTITION BY i ORDER BY s DESC, j) <= 20),
sc AS (SELECT p.user_id, nb.j AS product_id, sum(nb.s * p.rating) AS score
       FROM p JOIN nb ON p.product_id = nb.i
       WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = p.user_id AND r.product_id = nb.j)
       GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id) AS INTEGER) AS rank,
       product_id, score
FROM sc QUALIFY rank <= 30
"""


def als_rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-10 matrix factorisation of current ratings; every training pair predicted back."""
    from sparkworks.operators.ml import regression_error
    from sparkworks.operators.recommend import als_fit_predict
    cur = current_ratings(spark, data_dir).select("user_id", "product_id", "rating")
    scored = als_fit_predict(cur).cache()
    log.info("als_rating_error training mean squared error %.4f", regression_error(scored, "rating"))
    return scored


def cross_validate_recommender(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Every current rating, predicted by a factorisation that hasn't seen its fold.

    Folds are ``k`` stretches of equal size in time order.  The mean squared error of each fold and of
    all is logged."""
    from sparkworks.operators.recommend import cross_validated
    cur = current_ratings(spark, data_dir).select("user_id", "product_id", "rating", "rated_at")
    indexed = with_row_index(cur, ["rated_at", "user_id", "product_id"], name="_idx")
    sized = attach_one_row(indexed, indexed.agg(F.count(F.lit(1)).alias("_n")))
    folds = sized.select("user_id", "product_id", "rating", F.floor(F.col("_idx") * k / F.col("_n")).cast("int").alias("fold"))
    predicted = cross_validated(folds, k)
    error = F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("error")
    for row in predicted.rollup("fold").agg(error).orderBy("fold").collect():  # one row per fold
        log.info("cross-validation, fold %s: mean squared error %s", "all" if row.fold is None else row.fold, row.error)
    return predicted


def als_recommend(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each user's top ten products by predicted score; rated products are not excluded."""
    from sparkworks.operators.recommend import als_top_n
    cur = current_ratings(spark, data_dir).select("user_id", "product_id", "rating")
    return als_top_n(cur, n)


def cluster_exemplars(spark: SparkSession, data_dir: str, k: int = 2, n: int = 5, m: int = 3) -> DataFrame:
    """For each taste cluster of shoppers, the ``n`` members nearest its centre with their ``m`` best-rated products.

    Shoppers are embedded by the user factors of a rating factorisation and
    clustered with k-means; nearest members and best ratings are per-group
    top-n selections.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import vector_to_array
    from sparkworks.operators.recommend import _fit_saved
    cur = current_ratings(spark, data_dir).select("user_id", "product_id", "rating", "rated_at")
    model, users, _, _ = _fit_saved(cur.select("user_id", "product_id", "rating"))
    factors = model.userFactors.select(F.col("id").alias("_u"), "features").join(users, "_u")
    from pyspark.ml.functions import array_to_vector
    data = factors.withColumn("fv", array_to_vector("features"))
    km = KMeans(featuresCol="fv", k=k, seed=42, maxIter=20).fit(data)
    centres = km.clusterCenters()
    centre_arr = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    scored = km.transform(data).withColumn("cluster", F.col("prediction").cast("int"))
    diff = F.zip_with(vector_to_array("fv"), F.get(centre_arr, F.col("cluster")), lambda a, b: (a - b) * (a - b))
    dist = F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v)
    members = top_n_per_group(scored.select("user_id", "cluster", dist.alias("distance")), ["cluster"],
                              [F.col("distance").asc(), F.col("user_id").asc()], n, "member_rank")
    best = top_n_per_group(cur, ["user_id"], [F.col("rating").desc(), F.col("rated_at").desc(),
                                              F.col("product_id").asc()], m, "product_rank")
    return members.join(best, "user_id").select(
        "cluster", F.col("member_rank").cast("int").alias("member_rank"), "user_id", "distance",
        F.col("product_rank").cast("int").alias("product_rank"), "product_id", "rating")


def ratings_upsert(spark: SparkSession, data_dir: str, cutoff: str = "2025-07-01") -> DataFrame:
    """Merge later ratings into an earlier snapshot by (user, product): the classic keyed upsert.

    The snapshot holds the current rating of every pair as of ``cutoff``; the
    update batch holds the current rating of every pair re-rated since.  After
    the upsert the table equals the current ratings over all rows.
    """
    from sparkworks.operators.relational import upsert_by_key
    from sparkworks.sources.tables import latest_per_key
    ratings = read_table(spark, data_dir, "ratings", RATING_COLUMNS)
    order = [F.col("rated_at").desc(), F.col("rating").desc_nulls_last()]
    before = latest_per_key(ratings.where(F.col("rated_at") < F.lit(cutoff).cast("timestamp")),
                            ["user_id", "product_id"], order)
    after = latest_per_key(ratings.where(F.col("rated_at") >= F.lit(cutoff).cast("timestamp")),
                           ["user_id", "product_id"], order)
    return upsert_by_key(before, after, ["user_id", "product_id"]).select(*RATING_COLUMNS)


RATINGS_UPSERT_SQL = """
SELECT user_id, product_id, rating, rated_at FROM ratings
QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY rated_at DESC, rating DESC NULLS LAST) = 1
"""


def verified_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current rating with the user's latest purchase of the product up to then, null if there is none.

    Ratings are unique per user and product, so a purchase meets at most one, and the join and the
    choice of the latest purchase share one partitioning."""
    buys = (current_transactions(spark, data_dir, ["transaction_id", "user_id", "product_id", "quantity", "ts"])
            .where("quantity > 0").drop("quantity"))
    rated = current_ratings(spark, data_dir)
    pair = ["user_id", "product_id"]
    before = rated.join(buys.withColumnsRenamed({c: f"bought_{c}" for c in pair}),
                        (F.col("user_id") == F.col("bought_user_id")) & (F.col("product_id") == F.col("bought_product_id"))
                        & (F.col("ts") <= F.col("rated_at")), "left")
    latest_first = F.struct((-F.unix_micros("ts")).alias("age"), "transaction_id", "ts")
    return (before.groupBy(*pair, "rating", "rated_at")
            .agg(F.min(F.when(F.col("ts").isNotNull(), latest_first)).alias("best"))
            .select(*pair, "rating", "rated_at", "best.transaction_id", F.col("best.ts").alias("bought_at")))


VERIFIED_RATINGS_SQL = """
WITH b AS (SELECT * FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1)
           WHERE quantity > 0),
r AS (SELECT * FROM (SELECT * FROM ratings QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY rated_at DESC, rating DESC NULLS LAST) = 1)
      WHERE rating IS NOT NULL)
SELECT r.user_id, r.product_id, r.rating, r.rated_at, b.transaction_id, b.ts AS bought_at
FROM r LEFT JOIN b ON b.user_id = r.user_id AND b.product_id = r.product_id AND b.ts <= r.rated_at
QUALIFY row_number() OVER (PARTITION BY r.user_id, r.product_id ORDER BY b.ts DESC NULLS LAST, b.transaction_id) = 1
"""
