"""Graph operators on edge tables: undirected views, triangles, neighbourhoods, PageRank.

Graphs are DataFrames of edges (and optionally vertices); every algorithm is
a sequence of joins and aggregations.  Triangle enumeration orients each
edge from the endpoint of lower (degree, id) to the higher one, so a vertex
only pairs up its out-neighbours, of which there are at most O(sqrt(|E|)):
a celebrity with a huge degree has few out-edges and generates few wedges.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.relational import top_n_per_group, with_row_index
from sparkworks.session import work_path, written


def undirected_edges(edges: DataFrame, src: str = "src_id", dst: str = "dst_id") -> DataFrame:
    """Distinct unordered pairs (a < b), self-loops dropped."""
    return (edges.where(F.col(src) != F.col(dst))
            .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct())


def degrees(und: DataFrame) -> DataFrame:
    """Number of distinct neighbours of every vertex of an undirected edge set."""
    ends = und.select(F.col("a").alias("v")).unionByName(und.select(F.col("b").alias("v")))
    return ends.groupBy("v").agg(F.count(F.lit(1)).alias("deg"))


def oriented_edges(und: DataFrame) -> DataFrame:
    """Each undirected edge as (lo, hi) with (deg(lo), lo) < (deg(hi), hi)."""
    deg = degrees(und)
    da = deg.select(F.col("v").alias("a"), F.col("deg").alias("da"))
    db = deg.select(F.col("v").alias("b"), F.col("deg").alias("db"))
    e = und.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    return e.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("lo"),
                    F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("hi"),
                    F.when(a_first, F.col("db")).otherwise(F.col("da")).alias("dhi"))


def triangles(und: DataFrame) -> DataFrame:
    """Every triangle once, as (v1, v2, v3) with v1 < v2 < v3."""
    o = oriented_edges(und)
    first = o.select(F.col("lo").alias("w"), F.col("hi").alias("x"), F.col("dhi").alias("dx"))
    second = o.select(F.col("lo").alias("w"), F.col("hi").alias("y"), F.col("dhi").alias("dy"))
    # A wedge x <- w -> y, each unordered pair of out-neighbours once.
    wedges = first.join(second, "w").where(
        (F.col("dx") < F.col("dy")) | ((F.col("dx") == F.col("dy")) & (F.col("x") < F.col("y"))))
    closing = und.select(F.col("a").alias("_p"), F.col("b").alias("_q"))
    closed = wedges.join(closing, (F.least("x", "y") == F.col("_p")) & (F.greatest("x", "y") == F.col("_q")),
                         "left_semi")
    tri = F.array_sort(F.array("w", "x", "y"))
    return closed.select(tri[0].alias("v1"), tri[1].alias("v2"), tri[2].alias("v3"))


def common_neighbours(und: DataFrame) -> DataFrame:
    """For each edge (a < b), the ascending list of vertices adjacent to both.

    A common neighbour of an edge's endpoints closes a triangle with it, so
    the lists come from the triangle list: each triangle contributes its third
    vertex to each of its three edges.
    """
    edge = lambda a, b, c: F.struct(F.col(a).alias("a"), F.col(b).alias("b"), F.col(c).alias("c"))
    edges = F.array(edge("v1", "v2", "v3"), edge("v1", "v3", "v2"), edge("v2", "v3", "v1"))
    per_edge = triangles(und).select(F.inline(edges))
    lists = per_edge.groupBy("a", "b").agg(F.array_sort(F.collect_list("c")).alias("common"))
    empty = F.array().cast("array<bigint>")
    return und.join(lists, ["a", "b"], "left").select("a", "b", F.coalesce("common", empty).alias("common"))


def neighbours(und: DataFrame) -> DataFrame:
    """Adjacency rows (w, u): u is a neighbour of w."""
    return und.select(F.col("a").alias("w"), F.col("b").alias("u")).unionByName(
        und.select(F.col("b").alias("w"), F.col("a").alias("u")))


def friend_suggestions(und: DataFrame, n: int, hub_degree: int | None = None) -> DataFrame:
    """Per user, the ``n`` non-adjacent users sharing the most neighbours (ties to smaller id).

    mutual(u, v) counts middle vertices adjacent to both.  Middles are split
    by degree: a *light* middle (degree <= ``hub_degree``) emits its pairs of
    neighbours (at most hub_degree^2 rows each), while *hubs* never emit pairs.
    Instead, each vertex carries its hub signature (the sorted hubs it is
    adjacent to), and the hub part of mutual(u, v) is the size of the
    intersection of the two signatures.  Candidates that share only hubs with
    u all have the same score within a signature class, so for each class u
    touches only the lowest ids are fetched: ``n`` plus the number of that
    class's members excluded for u (neighbours, u itself, candidates already
    scored through light middles).  The result is exact, and no step emits
    all pairs of a hub's neighbourhood.  The default threshold is
    sqrt(2 |E|), which bounds both the light pairs (<= threshold * 2|E|) and
    the number of hubs (<= threshold).

    A candidate not met through a light middle shares at most u's hubs.  So
    u needs no class at all once its n-th candidate shares more than that,
    and otherwise only classes that share as many hubs as the n-th candidate
    has in common; such a class holds one of u's smallest hubs, all but that
    many less one, and is looked up by these alone.

    mutual(u, v) is the same both ways, so pairs are counted once, as u < v.
    Only pairs of two users who both follow hubs are joined with signatures.
    ``und`` is read several times and should be a stored table.
    """
    adj = neighbours(und)
    deg = degrees(und)
    if hub_degree is None:
        hub_degree = max(1, int(math.sqrt(2 * und.count())))
    hubs = written(deg.where(F.col("deg") > hub_degree)
                   .select(F.col("v").alias("w"), F.struct("deg", F.col("v").alias("h")).alias("hub")), "hubs")
    sig = written(adj.join(hubs, "w").groupBy("u")
                  .agg(F.array_sort(F.collect_list("hub"))["h"].alias("sig")), "signatures")  # smallest hubs first
    sig_u = sig.select("u", F.col("sig").alias("_su"))
    sig_v = sig.select(F.col("u").alias("v"), F.col("sig").alias("_sv"))

    light = adj.join(hubs.select("w"), "w", "left_anti").join(sig.select("u", F.lit(True).alias("_hubs")), "u", "left")
    # Both sides rename the same columns, so that one shuffle serves them.
    one, two = (light.select("w", F.col("u").alias(end), F.col("_hubs").isNotNull().alias(f"_h{end}")) for end in ("x", "y"))
    pairs = (one.join(two, "w").where("x < y").groupBy(F.col("x").alias("u"), F.col("y").alias("v"))
             .agg(F.count(F.lit(1)).alias("_ml"), F.bool_or("_hx").alias("_hu"), F.bool_or("_hy").alias("_hv")))
    met = written(pairs.join(und.select(F.col("a").alias("u"), F.col("b").alias("v")), ["u", "v"], "left_anti"), "candidates")
    both = F.col("_hu") & F.col("_hv")
    via_hubs = (met.where(both).join(sig_u, "u").join(sig_v, "v")
                .select("u", "v", (F.col("_ml") + F.size(F.array_intersect("_su", "_sv"))).alias("mutual"), "_hu", "_hv"))
    scored = met.where(~both).select("u", "v", F.col("_ml").alias("mutual"), "_hu", "_hv").unionByName(via_hubs)
    explicit = scored.select(F.inline(F.array(*[
        F.struct(F.col(u).alias("u"), F.col(v).alias("v"), "mutual", F.col(f"_h{u}").alias("_hubs")) for u, v in (("u", "v"), ("v", "u"))])))
    best = written(top_n_per_group(explicit, ["u"], [F.col("mutual").desc(), F.col("v").asc()], n), "best-candidates")
    last = best.where((F.col("rank") == n) & F.col("_hubs")).select("u", F.col("mutual").alias("_last"))
    needed = F.coalesce("_last", F.lit(1))
    open_users = written(sig_u.join(last, "u", "left").where(F.size("_su") >= needed)
                         .select("u", "_su", needed.cast("int").alias("_need")), "open-users")

    # Signature classes: members ranked by id inside each class.
    members = with_row_index(sig.select(F.col("sig").alias("cls"), F.col("u").alias("v")), ["cls", "v"], "_i")
    starts = members.groupBy("cls").agg(F.min("_i").alias("_start"))
    ranked = members.join(starts, "cls").select("cls", "v", (F.col("_i") - F.col("_start") + 1).alias("_rank"))
    class_hubs = sig.select(F.col("sig").alias("cls")).distinct().select("cls", F.explode("cls").alias("h"))
    smallest = F.slice("_su", F.lit(1), F.size("_su") - F.col("_need") + 1)
    touched = (open_users.select("u", "_su", "_need", F.explode(smallest).alias("h")).join(class_hubs, "h")
               .withColumn("_k", F.size(F.array_intersect("_su", "cls"))).where("_k >= _need").select("u", "cls", "_k").distinct())
    # Class members that are no new candidates: friends, the user, and those met through light middles.  No row comes twice.
    met_hubs = met.where(both)
    excluded = (adj.select(F.col("w").alias("u"), F.col("u").alias("v"))
                .unionByName(met_hubs.select("u", "v")).unionByName(met_hubs.select(F.col("v").alias("u"), F.col("u").alias("v")))
                .unionByName(sig.select("u", F.col("u").alias("v")))
                .join(open_users.select("u"), "u", "left_semi"))
    per_class = excluded.join(sig_v, "v").groupBy("u", F.col("_sv").alias("cls")).agg(F.count(F.lit(1)).alias("_e"))
    fetch = (touched.join(per_class, ["u", "cls"], "left")
             .select("u", "cls", "_k", F.explode(F.sequence(F.lit(1).cast("long"),
                                                            F.lit(n) + F.coalesce("_e", F.lit(0)))).alias("_rank"))
             .join(ranked, ["cls", "_rank"])
             .join(excluded, ["u", "v"], "left_anti")
             .select("u", "v", F.col("_k").alias("mutual")))

    # Users who follow no hub have their best candidates already.
    again = top_n_per_group(best.where("_hubs").select("u", "v", "mutual").unionByName(fetch), ["u"],
                            [F.col("mutual").desc(), F.col("v").asc()], n)
    top = best.where(~F.col("_hubs")).select("u", "v", "mutual", "rank").unionByName(again)
    return top.select(F.col("u").alias("user_id"), F.col("rank").cast("int").alias("rank"),
                      F.col("v").alias("candidate"), F.col("mutual").cast("bigint").alias("mutual"))


def with_shared_hubs(pairs: DataFrame, und: DataFrame, u: str, v: str, hub_degree: int) -> DataFrame:
    """Pairs of vertices with ``via_hubs``, the number of neighbours they share that have more than ``hub_degree``."""
    hubs = degrees(und).where(F.col("deg") > hub_degree).select(F.col("v").alias("w"))
    adj = neighbours(und).join(hubs, "w", "left_semi")
    both = (pairs.select(u, v).join(adj.withColumnRenamed("u", u), u).join(adj.withColumnRenamed("u", v), ["w", v])
            .groupBy(u, v).agg(F.count(F.lit(1)).alias("via_hubs")))
    return pairs.join(both, [u, v], "left").fillna(0, ["via_hubs"])


def hops_from(und: DataFrame, start: DataFrame) -> DataFrame:
    """Every vertex (v) reachable from those of ``start`` (v), with the fewest edges to one of them (hops).

    The search widens by one edge a round, each stored in the shared folder.  A neighbour of the last
    ring lies in that ring, in the one before it or in the next, so only two rings are compared."""
    spark = und.sparkSession
    folder = work_path(spark, "hops")
    adjacent = written(neighbours(und), "neighbours")
    schema = start.select("v").schema
    before = spark.createDataFrame([], schema)
    ring = start.select("v")
    for hops in itertools.count():
        path = f"{folder}/hops={hops}"
        ring.write.parquet(path)
        stored = spark.read.schema(schema).parquet(path)
        if stored.isEmpty():
            break
        reached = adjacent.join(stored.withColumnRenamed("v", "w"), "w").select(F.col("u").alias("v")).distinct()
        ring = reached.join(before.unionByName(stored), "v", "left_anti")
        before = stored
    return spark.read.schema(f"v {schema['v'].dataType.simpleString()}, hops int").parquet(folder)


CHECK_EVERY = 5         # rounds of PageRank between two looks at the largest change
LIST = 1000              # destinations in one list, about


def pagerank(edges: DataFrame, tol: float = 1e-4, max_iter: int | None = None, damping: float = 0.85) -> DataFrame:
    """Unnormalised PageRank: r(v) = (1 - d) + d * sum over u -> v of r(u) / outdeg(u), from r = 1.

    Each round joins the cached edges, as lists of up to ``LIST`` destinations of a
    source, with the current ranks and sums per destination; the new rank table, with the previous rank beside it, is
    checkpointed to the shared checkpoint folder, so the plan does not grow
    with the number of rounds.  Every fifth round the largest change is read
    from it; the job ends when no rank moved by more than ``tol``.  With
    ``max_iter``, ranks that still move after so many rounds are an error.
    """
    spark = edges.sparkSession
    from sparkworks.session import shared_root
    shared_root(spark)
    e = edges.select("src", "dst").distinct()
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    # Lists cost a round little to send; a source with very many edges has many of them and may be split at run time.
    part = F.pmod(F.xxhash64("dst"), F.ceil(F.col("_out") / LIST))
    weighted = (e.join(outdeg, "src").groupBy("src", (1.0 / F.col("_out")).alias("_w"), part.alias("_part"))
                .agg(F.sort_array(F.collect_list("dst")).alias("_to")).drop("_part").cache())
    vertices = e.select(F.col("src").alias("v")).unionByName(e.select(F.col("dst").alias("v"))).distinct()
    ranks = vertices.select("v", F.lit(1.0).alias("r")).checkpoint()
    for turn in itertools.count(1):
        by_src = ranks.select(F.col("v").alias("src"), "r")
        contrib = (weighted.join(by_src, "src").select(F.explode("_to").alias("v"), (F.col("r") * F.col("_w")).alias("_s"))
                   .groupBy("v").agg(F.sum("_s").alias("_s")))
        new = (ranks.withColumnRenamed("r", "_old").join(contrib, "v", "left")
               .select("v", (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("_s", F.lit(0.0))).alias("r"), "_old")
               .checkpoint())
        ranks = new.select("v", "r")
        if turn % CHECK_EVERY == 0 or turn == max_iter:
            delta = new.agg(F.max(F.abs(F.col("r") - F.col("_old")))).first()[0]
            if delta is None or delta <= tol:
                break
            if turn == max_iter:
                raise RuntimeError(f"ranks still change by {delta} after {turn} rounds")
    weighted.unpersist()
    return ranks
