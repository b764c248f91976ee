"""Jobs over labeled feature points: vector functions, matrix statistics and models.

Points carry an 8-value ``features`` array (null for a few rows), a
continuous ``label`` and a 0/1 ``flag``.  Matrix jobs treat the non-null
feature arrays as the rows of a tall matrix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.scalar import scale_elements, vector_columns
from sparkworks.operators import linalg
from sparkworks.operators.neighbours import nearest_points
from sparkworks.operators.stats import average_ranks
from sparkworks.session import work_path, written
from sparkworks.sources.tables import read_table

DIMS = 8


def _points(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    cols = columns or ["point_id", "label", "flag", "features"]
    return read_table(spark, data_dir, "points", cols)


def _matrix_rows(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return _points(spark, data_dir, columns).where(F.col("features").isNotNull())


# DuckDB text: the feature matrix in long form (point, dim, value).
POINT_CELLS_CTE = """
cells AS (SELECT point_id, CAST(i - 1 AS INTEGER) AS dim, features[i] AS x
          FROM points, range(1, 9) r(i) WHERE features IS NOT NULL)"""


def point_vector_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element access, size, non-zeros, dot product with ones and sparse form of each point."""
    pts = _points(spark, data_dir, ["point_id", "features"])
    return pts.select("point_id", *vector_columns(F.col("features"), [1.0] * DIMS))


POINT_VECTOR_FUNCTIONS_SQL = """
SELECT point_id, features[1] AS first, CAST(len(features) AS INTEGER) AS size,
       CAST(len(list_filter(features, lambda x: x <> 0)) AS INTEGER) AS nonzeros,
       list_sum(features) AS dot,
       CASE WHEN features IS NULL THEN NULL ELSE
         list_transform(list_filter(list_zip(features, range(0, len(features))), lambda p: p[1] <> 0), lambda p: CAST(p[2] AS INTEGER)) END AS sparse_indices,
       list_filter(features, lambda x: x <> 0) AS sparse_values
FROM points
"""


def elementwise_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point's features scaled by the weights (0, 1, ..., 7)."""
    pts = _points(spark, data_dir, ["point_id", "features"])
    return pts.select("point_id", scale_elements(F.col("features"), [float(i) for i in range(DIMS)]).alias("scaled"))


ELEMENTWISE_PRODUCT_SQL = """
SELECT point_id, CASE WHEN features IS NULL THEN NULL ELSE
  list_transform(range(1, len(features) + 1), lambda i: features[i] * (i - 1)) END AS scaled FROM points
"""


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features times the fixed 8 x 2 matrix [ones, alternating signs], row ids kept."""
    b = np.column_stack([np.ones(DIMS), np.array([1.0 if i % 2 == 0 else -1.0 for i in range(DIMS)])])
    rows = _matrix_rows(spark, data_dir, ["point_id", "features"])
    return rows.select("point_id", linalg.times_matrix(F.col("features"), b).alias("product"))


MATRIX_MULTIPLY_SQL = """
SELECT point_id, [list_sum(features),
                  list_sum(list_transform(range(1, 9), lambda i: features[i] * CASE WHEN i % 2 = 1 THEN 1 ELSE -1 END))] AS product
FROM points WHERE features IS NOT NULL
"""


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension: count, mean, sample variance, min, max, L1 and L2 norm (one pass)."""
    rows = _matrix_rows(spark, data_dir, ["features"])
    cells = rows.select(F.posexplode("features").alias("dim", "x"))
    return cells.groupBy(F.col("dim").cast("int").alias("dim")).agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.var_samp("x").alias("variance"),
        F.min("x").alias("min_value"), F.max("x").alias("max_value"),
        F.sum(F.abs("x")).alias("norm_l1"), F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("norm_l2"))


COLUMN_STATS_SQL = f"""
WITH {POINT_CELLS_CTE}
SELECT dim, count(x) AS n, avg(x) AS mean, var_samp(x) AS variance, min(x) AS min_value, max(x) AS max_value,
       sum(abs(x)) AS norm_l1, sqrt(sum(x * x)) AS norm_l2
FROM cells GROUP BY dim
"""


def gramian(spark: SparkSession, data_dir: str) -> DataFrame:
    """A^T A of the feature matrix as (i, j, value)."""
    rows = _matrix_rows(spark, data_dir, ["features"])
    return linalg.gram_matrix(rows, "features", DIMS)


GRAMIAN_SQL = f"""
WITH {POINT_CELLS_CTE}
SELECT a.dim AS i, b.dim AS j, sum(a.x * b.x) AS value
FROM cells a JOIN cells b ON a.point_id = b.point_id GROUP BY 1, 2
"""


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance between all feature dimensions."""
    rows = _matrix_rows(spark, data_dir, ["features"])
    return linalg.covariance_long(rows, "features", DIMS)


COVARIANCE_MATRIX_SQL = f"""
WITH {POINT_CELLS_CTE}
SELECT a.dim AS i, b.dim AS j, covar_samp(a.x, b.x) AS value
FROM cells a JOIN cells b ON a.point_id = b.point_id GROUP BY 1, 2
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman (average ranks for ties) correlation between all dimensions."""
    rows = _matrix_rows(spark, data_dir, ["point_id", "features"])
    pear = linalg.correlation_long(rows, "features", DIMS).withColumn("method", F.lit("pearson"))
    cells = rows.select("point_id", F.posexplode("features").alias("dim", "x"))
    ranked = average_ranks(cells, ["dim"], "x", "r")
    rank_rows = ranked.groupBy("point_id").agg(F.array_sort(F.collect_list(F.struct("dim", "r"))).alias("_r")) \
        .select(F.transform("_r", lambda s: s["r"]).alias("ranks"))
    spear = linalg.correlation_long(rank_rows, "ranks", DIMS).withColumn("method", F.lit("spearman"))
    return pear.unionByName(spear).select("method", F.col("i").cast("int").alias("i"),
                                          F.col("j").cast("int").alias("j"), "value")


CORRELATION_MATRIX_SQL = f"""
WITH {POINT_CELLS_CTE},
ranked AS (SELECT point_id, dim, x, rank() OVER (PARTITION BY dim ORDER BY x) + (count(*) OVER (PARTITION BY dim, x) - 1) / 2.0 AS r FROM cells),
pairs AS (SELECT a.dim AS i, b.dim AS j, a.x AS ax, b.x AS bx, a.r AS ar, b.r AS br
          FROM ranked a JOIN ranked b ON a.point_id = b.point_id)
SELECT 'pearson' AS method, i, j, CASE WHEN i = j THEN 1.0 ELSE covar_samp(ax, bx) / nullif(stddev_samp(ax) * stddev_samp(bx), 0) END AS value
FROM pairs GROUP BY i, j
UNION ALL
SELECT 'spearman', i, j, CASE WHEN i = j THEN 1.0 ELSE covar_samp(ar, br) / nullif(stddev_samp(ar) * stddev_samp(br), 0) END
FROM pairs GROUP BY i, j
"""


def column_similarities(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Cosine similarity of feature columns (i < j): exact, and DIMSUM-sampled at ``threshold``."""
    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.linalg.distributed import RowMatrix
    rows = _matrix_rows(spark, data_dir, ["features"])
    exact = linalg.pairwise_aggregate(
        rows, "features", DIMS,
        lambda a, b: F.try_divide(F.sum(a * b), F.sqrt(F.sum(a * a)) * F.sqrt(F.sum(b * b))))
    exact = exact.where(F.col("i") < F.col("j")).select(F.lit("exact").alias("method"), "i", "j", "value")
    matrix = RowMatrix(rows.rdd.map(lambda r: Vectors.dense(r["features"])))
    sampled_entries = matrix.columnSimilarities(threshold).entries.map(lambda e: (int(e.i), int(e.j), float(e.value)))
    sampled = spark.createDataFrame(sampled_entries, "i int, j int, value double") \
        .select(F.lit("sampled").alias("method"), "i", "j", "value")
    return exact.select("method", F.col("i").cast("int"), F.col("j").cast("int"), "value").unionByName(sampled)


def _top_eigen(long: DataFrame, k: int):
    """Top-k eigenpairs of an 8 x 8 matrix given in long form (64 values reach the driver)."""
    return linalg.top_eigen(linalg.to_numpy(long, DIMS), k)


def pca(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Top-k principal components of the sample covariance; rows projected without centring."""
    rows = _matrix_rows(spark, data_dir)
    _, components = _top_eigen(linalg.covariance_long(rows, "features", DIMS), k)
    return rows.select("point_id", "label", "flag", linalg.times_matrix(F.col("features"), components).alias("projected"))


def svd(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top-k singular values, right vectors V and distributed left vectors U = A V / s.

    V and s come from the eigen-decomposition of the 8 x 8 Gram matrix; U is a
    row-wise product, so each point's row of U is computed where the point is.
    """
    rows = _matrix_rows(spark, data_dir, ["point_id", "features"])
    values, v = _top_eigen(linalg.gram_matrix(rows, "features", DIMS), k)
    s = np.sqrt(np.clip(values, 0.0, None))
    u_matrix = v / np.where(s > 0, s, np.inf)
    s_row = spark.createDataFrame([("s", 0, [float(x) for x in s])], "kind string, row bigint, values array<double>")
    v_rows = spark.createDataFrame([("v", i, [float(x) for x in v[i]]) for i in range(DIMS)],
                                   "kind string, row bigint, values array<double>")
    u_rows = rows.select(F.lit("u").alias("kind"), F.col("point_id").alias("row"),
                         linalg.times_matrix(F.col("features"), u_matrix).alias("values"))
    return s_row.unionByName(v_rows).unionByName(u_rows)


def linear_regression_gd(spark: SparkSession, data_dir: str, iters: int = 100, step: float = 0.1) -> DataFrame:
    """Least squares without intercept by full-batch gradient descent; weights and training error."""
    from sparkworks.operators.ml import gradient_descent_fit
    rows = _matrix_rows(spark, data_dir, ["features", "label"])
    w, mse = gradient_descent_fit(rows, DIMS, iters, step)
    out = [("weight", i, w[i]) for i in range(DIMS)] + [("mse", None, mse)]
    return spark.createDataFrame(out, "kind string, dim int, value double")


def linear_regression_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS with intercept: coefficient rows and one prediction row per point."""
    from sparkworks.operators.ml import ordinary_least_squares
    rows = _matrix_rows(spark, data_dir, ["point_id", "features", "label"])
    coefs, intercept, preds = ordinary_least_squares(rows)
    coef_rows = spark.createDataFrame([("coef", "intercept", intercept)] +
                                      [("coef", f"x{i}", float(c)) for i, c in enumerate(coefs)],
                                      "kind string, name string, value double")
    pred_rows = preds.select(F.lit("prediction").alias("kind"), F.col("point_id").cast("string").alias("name"),
                             F.col("prediction").alias("value"))
    return coef_rows.unionByName(pred_rows)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary logistic model without intercept on flag: probability and prediction per point."""
    from sparkworks.operators.ml import logistic_without_intercept
    return logistic_without_intercept(_matrix_rows(spark, data_dir))


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear hinge-loss classifier of flag without intercept: margin and prediction per point."""
    from sparkworks.operators.ml import hinge_classifier
    return hinge_classifier(_matrix_rows(spark, data_dir))


def tree_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree, random forest and boosted trees on flag: training accuracy, depth and size."""
    from sparkworks.operators.ml import tree_models
    results = tree_models(_matrix_rows(spark, data_dir), work_path(spark, "tree-models"))
    return spark.createDataFrame(results, "model string, accuracy double, depth int, nodes bigint")


def regression_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance-reducing regression tree of label (depth 5): prediction per point."""
    from sparkworks.operators.ml import regression_tree_fit
    return regression_tree_fit(_matrix_rows(spark, data_dir))


def isotonic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotone non-decreasing fit of label against the first feature."""
    from sparkworks.operators.isotonic import isotonic_fit as fit
    rows = _matrix_rows(spark, data_dir).select("point_id", F.get("features", 0).alias("x"), "label")
    return fit(rows, "x", "label")


def neural_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network (8, 10, 2) on flag; predictions for the held-out fifth."""
    from sparkworks.operators.ml import neural_network
    return neural_network(_matrix_rows(spark, data_dir), [DIMS, 10, 2])


def kmeans(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """k-means (k = 4, 20 iterations, best of 3 starts): cluster and squared distance per point."""
    from sparkworks.operators.ml import kmeans_best_of
    return kmeans_best_of(_matrix_rows(spark, data_dir, ["point_id", "features"]), k, 20, 3,
                          work_path(spark, "kmeans"))


def gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-component Gaussian mixture: component, membership probabilities, weight and mean."""
    from sparkworks.operators.ml import gaussian_mixture_fit
    return gaussian_mixture_fit(_matrix_rows(spark, data_dir, ["point_id", "features"]))


def libsvm_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write points as LIBSVM text (label = flag, 1-based indices) and read them back densely."""
    from sparkworks.sources.formats import read_libsvm, write_libsvm
    rows = _matrix_rows(spark, data_dir, ["flag", "features"])
    path = work_path(spark, "libsvm")
    write_libsvm(rows.select(F.col("flag").cast("double").alias("label"), "features"), path)
    back = read_libsvm(spark, path, DIMS)
    return back.select("label", "features")


LIBSVM_ROUNDTRIP_SQL = "SELECT CAST(flag AS DOUBLE) AS label, features FROM points WHERE features IS NOT NULL"


def points_qr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tall-skinny QR of the feature matrix: R (8 rows) and the distributed Q, row ids kept.

    R comes from MLlib's tall-skinny QR (per-partition factorisations merged
    up a tree); Q = A R^-1 is a row-wise product computed where each point is.
    """
    rows = _matrix_rows(spark, data_dir, ["point_id", "features"])
    r = linalg.tall_skinny_r(rows, "features")
    r_rows = spark.createDataFrame([("r", i, [float(x) for x in r[i]]) for i in range(r.shape[0])],
                                   "kind string, row bigint, values array<double>")
    q_rows = rows.select(F.lit("q").alias("kind"), F.col("point_id").alias("row"),
                         linalg.times_matrix(F.col("features"), np.linalg.inv(r)).alias("values"))
    return r_rows.unionByName(q_rows)


def points_coordinate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature matrix in coordinate form: (point_id, dimension, value) for non-zero cells."""
    rows = _matrix_rows(spark, data_dir, ["point_id", "features"])
    return linalg.matrix_entries(rows, "point_id", "features").select(
        F.col("i").alias("point_id"), F.col("j").alias("dim"), "value")


POINTS_COORDINATE_ENTRIES_SQL = f"""
WITH {POINT_CELLS_CTE}
SELECT point_id, dim, x AS value FROM cells WHERE x <> 0
"""


def knn_classifier(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each point's flag beside the one that most of its ``k`` nearest other points have, ties to the smaller.

    Points without eight finite features are left out; a neighbour without a flag has no vote."""
    valid = (F.size("features") == DIMS) & F.forall("features", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    points = written(_points(spark, data_dir, ["point_id", "flag", "features"]).where(valid), "valid-points")
    near = nearest_points(points, "point_id", k, DIMS)
    flags = points.where("flag is not null").select(F.col("point_id").alias("other"), "flag")
    votes = near.join(flags, "other").groupBy("point_id", "flag").agg(F.count("*").alias("votes"))
    most = votes.groupBy("point_id").agg(F.min(F.struct(-F.col("votes"), "flag"))["flag"].alias("predicted"))
    return points.select("point_id", "flag").join(most, "point_id", "left")


KNN_CLASSIFIER_SQL = """
WITH p AS (SELECT point_id, flag, features FROM points
           WHERE len(features) = 8 AND len(list_filter(features, lambda x: x IS NOT NULL AND isfinite(x))) = 8),
n AS (SELECT a.point_id, b.flag FROM p a JOIN p b ON a.point_id <> b.point_id
      QUALIFY row_number() OVER (PARTITION BY a.point_id ORDER BY list_distance(a.features, b.features), b.point_id) <= 5),
v AS (SELECT point_id, flag AS predicted FROM n WHERE flag IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY count(*) DESC, flag) = 1)
SELECT point_id, flag, predicted FROM p LEFT JOIN v USING (point_id)
"""
