"""Social-graph jobs over shopper follow edges: graph summary, triangles, friends, PageRank.

``follows`` holds directed edges; the friendship graph is its undirected
view (distinct unordered pairs, self-loops dropped).  Shoppers are vertex
attributes; endpoints without a shopper row are vertices with null
attributes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators import graph
from sparkworks.operators.components import connected_components
from sparkworks.operators.relational import top_n_per_group
from sparkworks.session import written
from sparkworks.sources.tables import clean_location, current_transactions, read_table

UNDIRECTED_CTE = """
und AS (SELECT DISTINCT least(src_id, dst_id) AS a, greatest(src_id, dst_id) AS b FROM follows WHERE src_id <> dst_id)"""


def _follows(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "follows", columns or ["src_id", "dst_id"])


def _friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.undirected_edges(_follows(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge counts of the property graph (shoppers plus unknown endpoints)."""
    f = _follows(spark, data_dir)
    ids = (read_table(spark, data_dir, "shoppers", ["user_id"]).select(F.col("user_id").alias("v"))
           .unionByName(f.select(F.col("src_id").alias("v"))).unionByName(f.select(F.col("dst_id").alias("v"))))
    vertices = ids.agg(F.count_distinct("v").alias("vertices"))
    edges = f.agg(F.count(F.lit(1)).alias("edges"), F.count_if(F.col("src_id") == F.col("dst_id")).alias("self_loops"))
    distinct_edges = f.distinct().agg(F.count(F.lit(1)).alias("distinct_edges"))
    undirected = graph.undirected_edges(f).agg(F.count(F.lit(1)).alias("undirected_edges"))
    from sparkworks.operators.relational import attach_one_row
    one = attach_one_row(attach_one_row(attach_one_row(vertices, edges), distinct_edges), undirected)
    return one.select("vertices", "edges", "distinct_edges", "undirected_edges", "self_loops")


GRAPH_SUMMARY_SQL = f"""
WITH {UNDIRECTED_CTE}
SELECT (SELECT count(*) FROM (SELECT user_id FROM shoppers UNION SELECT src_id FROM follows UNION SELECT dst_id FROM follows)) AS vertices,
       (SELECT count(*) FROM follows) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src_id, dst_id FROM follows)) AS distinct_edges,
       (SELECT count(*) FROM und) AS undirected_edges,
       (SELECT count(*) FROM follows WHERE src_id = dst_id) AS self_loops
"""


def family_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """'family' edges (any case or padding) with handle and age of both endpoints."""
    f = _follows(spark, data_dir, ["src_id", "dst_id", "relation", "created_at"]).where(
        F.lower(F.trim("relation")) == "family")
    s = read_table(spark, data_dir, "shoppers", ["user_id", "handle", "age"])
    src = s.select(F.col("user_id").alias("src_id"), F.col("handle").alias("src_handle"), F.col("age").alias("src_age"))
    dst = s.select(F.col("user_id").alias("dst_id"), F.col("handle").alias("dst_handle"), F.col("age").alias("dst_age"))
    return f.join(src, "src_id", "left").join(dst, "dst_id", "left").select(
        "src_id", "dst_id", "created_at", "src_handle", "src_age", "dst_handle", "dst_age")


FAMILY_TRIPLETS_SQL = """
SELECT f.src_id, f.dst_id, f.created_at, s.handle AS src_handle, s.age AS src_age, d.handle AS dst_handle, d.age AS dst_age
FROM follows f LEFT JOIN shoppers s ON s.user_id = f.src_id LEFT JOIN shoppers d ON d.user_id = f.dst_id
WHERE lower(trim(f.relation)) = 'family'
"""


def triangle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every triangle of the friendship graph once, as v1 < v2 < v3."""
    return graph.triangles(_friendships(spark, data_dir))


TRIANGLE_LIST_SQL = f"""
WITH {UNDIRECTED_CTE}
SELECT e1.a AS v1, e1.b AS v2, e2.b AS v3
FROM und e1 JOIN und e2 ON e1.a = e2.a AND e1.b < e2.b JOIN und e3 ON e3.a = e1.b AND e3.b = e2.b
"""


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles and distinct neighbours of every endpoint of the follow table (zeros included)."""
    f = _follows(spark, data_dir)
    und = graph.undirected_edges(f)
    t = graph.triangles(und)
    per_vertex = (t.select(F.explode(F.array("v1", "v2", "v3")).alias("user_id"))
                  .groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles")))
    deg = graph.degrees(und).select(F.col("v").alias("user_id"), F.col("deg").alias("degree"))
    vertices = f.select(F.col("src_id").alias("user_id")).unionByName(f.select(F.col("dst_id").alias("user_id"))).distinct()
    return (vertices.join(deg, "user_id", "left").join(per_vertex, "user_id", "left")
            .select("user_id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
                    F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


TRIANGLE_COUNT_SQL = f"""
WITH {UNDIRECTED_CTE},
t AS (SELECT e1.a AS v1, e1.b AS v2, e2.b AS v3
      FROM und e1 JOIN und e2 ON e1.a = e2.a AND e1.b < e2.b JOIN und e3 ON e3.a = e1.b AND e3.b = e2.b),
tv AS (SELECT v, count(*) AS n FROM (SELECT v1 AS v FROM t UNION ALL SELECT v2 FROM t UNION ALL SELECT v3 FROM t) GROUP BY v),
dv AS (SELECT v, count(*) AS d FROM (SELECT a AS v FROM und UNION ALL SELECT b FROM und) GROUP BY v),
vs AS (SELECT src_id AS v FROM follows UNION SELECT dst_id FROM follows)
SELECT vs.v AS user_id, CAST(coalesce(dv.d, 0) AS BIGINT) AS degree, CAST(coalesce(tv.n, 0) AS BIGINT) AS triangles
FROM vs LEFT JOIN dv ON dv.v = vs.v LEFT JOIN tv ON tv.v = vs.v
"""


def common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each friendship {a, b}, the friends they share (ascending) and how many."""
    lists = graph.common_neighbours(_friendships(spark, data_dir))
    return lists.select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), "common",
                        F.size("common").cast("int").alias("shared"))


COMMON_FRIENDS_SQL = f"""
WITH {UNDIRECTED_CTE},
adj AS (SELECT a AS u, b AS v FROM und UNION ALL SELECT b, a FROM und),
c AS (SELECT e.a, e.b, list_sort(list(x.v)) AS common
      FROM und e JOIN adj x ON x.u = e.a JOIN adj y ON y.u = e.b AND y.v = x.v GROUP BY e.a, e.b)
SELECT und.a AS user_a, und.b AS user_b, coalesce(c.common, []::BIGINT[]) AS common, CAST(len(coalesce(c.common, [])) AS INTEGER) AS shared
FROM und LEFT JOIN c ON c.a = und.a AND c.b = und.b
"""


def recommend_friends(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per user, the ``n`` non-friends sharing the most friends, ties to the smaller id."""
    return graph.friend_suggestions(written(_friendships(spark, data_dir), "friendships"), n)


RECOMMEND_FRIENDS_SQL = f"""
WITH {UNDIRECTED_CTE},
adj AS (SELECT a AS u, b AS v FROM und UNION ALL SELECT b, a FROM und),
m AS (SELECT x.v AS u, y.v AS cand, count(*) AS mutual FROM adj x JOIN adj y ON x.u = y.u AND x.v <> y.v GROUP BY 1, 2),
c AS (SELECT m.* FROM m WHERE NOT EXISTS (SELECT 1 FROM adj WHERE adj.u = m.u AND adj.v = m.cand))
SELECT u AS user_id, CAST(row_number() OVER (PARTITION BY u ORDER BY mutual DESC, cand) AS INTEGER) AS rank, cand AS candidate, mutual
FROM c QUALIFY rank <= 10
"""


HUB_DEGREE = 12             # a user with more friends than this is a hub


def recommend_friends_at_scale(spark: SparkSession, data_dir: str, n: int = 10, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """The suggestions of :func:`recommend_friends`, and how many of the shared friends are hubs.

    ``hub_degree`` changes ``via_hubs`` only: hubs count in full, as users, candidates and shared friends."""
    und = written(_friendships(spark, data_dir), "friendships")
    found = written(graph.friend_suggestions(und, n), "suggestions")
    return graph.with_shared_hubs(found, und, "user_id", "candidate", hub_degree).select(
        "user_id", "rank", "candidate", "mutual", "via_hubs")


RECOMMEND_FRIENDS_AT_SCALE_SQL = f"""
WITH {UNDIRECTED_CTE},
adj AS (SELECT a AS u, b AS v FROM und UNION ALL SELECT b, a FROM und),
d AS (SELECT u, count(*) AS deg FROM adj GROUP BY u),
m AS (SELECT x.v AS u, y.v AS cand, count(*) AS mutual, count(*) FILTER (d.deg > {HUB_DEGREE}) AS via_hubs
      FROM adj x JOIN adj y ON x.u = y.u AND x.v <> y.v JOIN d ON d.u = x.u GROUP BY 1, 2),
c AS (SELECT m.* FROM m WHERE NOT EXISTS (SELECT 1 FROM adj WHERE adj.u = m.u AND adj.v = m.cand))
SELECT u AS user_id, CAST(row_number() OVER (PARTITION BY u ORDER BY mutual DESC, cand) AS INTEGER) AS rank, cand AS candidate, mutual, via_hubs
FROM c QUALIFY rank <= 10
"""


def friend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's connected group of friends: its smallest user_id and its size.

    Users without friendships are groups of one."""
    follows = read_table(spark, data_dir, "follows", ["src_id", "dst_id"])
    users = (read_table(spark, data_dir, "shoppers", ["user_id"]).unionByName(follows.select(F.col("src_id").alias("user_id")))
             .unionByName(follows.select(F.col("dst_id").alias("user_id"))).distinct())
    groups = connected_components(follows, "src_id", "dst_id").select(F.col("node").alias("user_id"), "component")
    placed = written(users.join(groups, "user_id", "left").select("user_id", F.coalesce("component", "user_id").alias("group_id")), "friend-groups")
    return placed.join(placed.groupBy("group_id").agg(F.count("*").alias("size")), "group_id").select("user_id", "group_id", "size")


def pagerank(spark: SparkSession, data_dir: str, tol: float = 1e-4) -> DataFrame:
    """Unnormalised PageRank over distinct directed follows (no self-loops), with handles."""
    f = _follows(spark, data_dir).where(F.col("src_id") != F.col("dst_id")).select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    ranks = graph.pagerank(f, tol=tol)
    handles = read_table(spark, data_dir, "shoppers", ["user_id", "handle"])
    return ranks.select(F.col("v").alias("user_id"), F.col("r").alias("rank")).join(handles, "user_id", "left") \
        .select("user_id", "handle", "rank")


def edge_common_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges per weight, the weight being the dot product of the endpoints' 0/1 profile features."""
    und = _friendships(spark, data_dir)
    s = read_table(spark, data_dir, "shoppers", ["user_id", "age", "location_id"]).select(
        "user_id",
        F.when(clean_location().isNotNull(), 1).otherwise(0).alias("f1"),
        F.when(F.col("age").isNotNull(), 1).otherwise(0).alias("f2"),
        F.when(F.col("age") >= 30, 1).otherwise(0).alias("f3"))
    fa = s.select(F.col("user_id").alias("a"), F.col("f1").alias("a1"), F.col("f2").alias("a2"), F.col("f3").alias("a3"))
    fb = s.select(F.col("user_id").alias("b"), F.col("f1").alias("b1"), F.col("f2").alias("b2"), F.col("f3").alias("b3"))
    j = und.join(fa, "a", "left").join(fb, "b", "left").fillna(0, ["a1", "a2", "a3", "b1", "b2", "b3"])
    weight = (F.col("a1") * F.col("b1") + F.col("a2") * F.col("b2") + F.col("a3") * F.col("b3")).cast("int")
    return j.groupBy(weight.alias("weight")).agg(F.count(F.lit(1)).alias("edges"))


EDGE_COMMON_FEATURES_SQL = f"""
WITH {UNDIRECTED_CTE},
f AS (SELECT user_id, CASE WHEN nullif(trim(location_id), '') IS NOT NULL THEN 1 ELSE 0 END AS f1,
             CASE WHEN age IS NOT NULL THEN 1 ELSE 0 END AS f2, CASE WHEN age >= 30 THEN 1 ELSE 0 END AS f3 FROM shoppers)
SELECT CAST(coalesce(x.f1, 0) * coalesce(y.f1, 0) + coalesce(x.f2, 0) * coalesce(y.f2, 0) + coalesce(x.f3, 0) * coalesce(y.f3, 0) AS INTEGER) AS weight,
       count(*) AS edges
FROM und LEFT JOIN f x ON x.user_id = und.a LEFT JOIN f y ON y.user_id = und.b GROUP BY 1
"""


def power_iteration_clustering(spark: SparkSession, data_dir: str, k: int = 2, iters: int = 10) -> DataFrame:
    """Two clusters of users from friendship similarities (edge multiplicity) by power iteration."""
    from pyspark.ml.clustering import PowerIterationClustering
    f = _follows(spark, data_dir).where(F.col("src_id") != F.col("dst_id"))
    sims = (f.select(F.least("src_id", "dst_id").alias("src"), F.greatest("src_id", "dst_id").alias("dst"))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    pic = PowerIterationClustering(k=k, maxIter=iters, initMode="degree", weightCol="weight")
    return pic.assignClusters(sims).select(F.col("id").alias("user_id"), "cluster")


PAIRS_A_TASK = 1_000_000    # pairs of a friendship and a product that one task counts


def _bought_by_friends(friends: DataFrame, owned: DataFrame) -> DataFrame:
    """How many friends of each user have bought each product: (user_id, product_id, friends).

    Tasks are dealt by the pairs they will make, as a few megabytes of friendships can make very many.  A buyer
    with too many pairs for one task is spread over several."""
    buyers = (friends.groupBy("friend").agg(F.count("*").alias("users"))
              .join(owned.groupBy(F.col("user_id").alias("friend")).agg(F.count("*").alias("products")), "friend"))
    pairs = written(buyers.select("friend", (F.col("users") * F.col("products")).alias("pairs")), "pairs-per-buyer")
    tasks = math.ceil((pairs.agg(F.sum("pairs")).first()[0] or 1) / PAIRS_A_TASK)
    spread = pairs.select("friend", F.ceil(F.col("pairs") / PAIRS_A_TASK).alias("parts"))
    sent = friends.join(spread, "friend").select("user_id", "friend", F.pmod(F.xxhash64("user_id"), "parts").alias("part"))
    held = owned.withColumnRenamed("user_id", "friend").join(spread, "friend").select(
        "friend", "product_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    return (sent.repartition(tasks, "friend", "part").join(held.repartition(tasks, "friend", "part"), ["friend", "part"])
            .repartition(tasks, "user_id", "product_id").groupBy("user_id", "product_id").agg(F.count("*").alias("friends")))


def friends_bought(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each user, the ``n`` products that most of their friends have bought and they have not.

    Purchases are reduced to one row per buyer and product before they meet the friendships, so a
    friendship carries at most the catalogue; the products of a much-followed user are counted in many tasks."""
    buys = current_transactions(spark, data_dir, ["user_id", "product_id", "quantity"]).where("quantity > 0")
    owned = written(buys.where("product_id is not null").select("user_id", "product_id").distinct(), "owned")
    friends = written(graph.neighbours(_friendships(spark, data_dir)).select(F.col("w").alias("friend"), F.col("u").alias("user_id")),
                      "friends")
    new = _bought_by_friends(friends, owned).join(owned, ["user_id", "product_id"], "left_anti")
    return top_n_per_group(new, ["user_id"], [F.desc("friends"), "product_id"], n).select(
        "user_id", F.col("rank").cast("int").alias("rank"), "product_id", "friends")


FRIENDS_BOUGHT_SQL = f"""
WITH {UNDIRECTED_CTE},
f AS (SELECT a AS user_id, b AS friend FROM und UNION ALL SELECT b, a FROM und),
o AS (SELECT DISTINCT user_id, product_id
      FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1)
      WHERE quantity > 0 AND product_id IS NOT NULL),
c AS (SELECT f.user_id, o.product_id, count(*) AS friends FROM f JOIN o ON o.user_id = f.friend GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY friends DESC, product_id) AS INTEGER) AS rank, product_id, friends
FROM c ANTI JOIN o USING (user_id, product_id) QUALIFY rank <= 10
"""


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest friendships between each user and the user whom most others follow; null if unconnected."""
    follows = _follows(spark, data_dir)
    ends = follows.select(F.explode(F.array("src_id", "dst_id")).alias("user_id"))
    users = read_table(spark, data_dir, "shoppers", ["user_id"]).unionByName(ends).where("user_id is not null").distinct()
    star = (follows.where("src_id != dst_id").distinct().groupBy(F.col("dst_id").alias("v")).agg(F.count("*").alias("followers"))
            .orderBy(F.desc("followers"), "v").limit(1).select("v"))
    return users.join(graph.hops_from(_friendships(spark, data_dir), star).withColumnRenamed("v", "user_id"), "user_id", "left")


DEGREES_OF_SEPARATION_SQL = f"""
WITH RECURSIVE {UNDIRECTED_CTE},
f AS (SELECT a AS v, b AS w FROM und UNION ALL SELECT b, a FROM und),
star AS (SELECT dst_id AS v FROM follows WHERE src_id <> dst_id GROUP BY dst_id ORDER BY count(DISTINCT src_id) DESC, dst_id LIMIT 1),
walk AS (SELECT v, 0 AS hops FROM star UNION SELECT f.w, hops + 1 FROM walk JOIN f ON f.v = walk.v WHERE hops < 20),
near AS (SELECT v, min(hops) AS hops FROM walk GROUP BY v),
users AS (SELECT user_id FROM shoppers UNION SELECT src_id FROM follows UNION SELECT dst_id FROM follows)
SELECT user_id, hops FROM users LEFT JOIN near ON v = user_id WHERE user_id IS NOT NULL
"""
