"""A Merkle manifest of a document table, and the check of a copy against it.

Each row becomes a leaf.  Within its source, a leaf's place is the rank of its doc_id: the ids are kept
as bitmaps of 64 ids a word, merged while grouping, with running counts of the words before each one,
so no document is sorted.  Sixteen neighbouring nodes at a time lie in one array keyed by their place
and become the node above, up to one node per source; the sources' nodes are joined likewise.  Going
back down gives every leaf its siblings on the way to the root, with which a copy can be checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkworks.operators.relational import with_row_index
from sparkworks.session import written

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
FAN = 4                     # bits of a place that one level takes: sixteen nodes become one
STEP = 10                   # bits of a word number that one level of counts takes
FEW = 4096                  # word groups of one source that are counted in one window

PATH = "array<struct<left: string, right: string>>"


def leaf_digest(fields: list[str] = FIELDS) -> Column:
    """SHA-256 of a row: each value as text after its length in bytes, '-' for null."""
    def part(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[part(name) for name in fields]), 256)


def _together(digests: Column) -> Column:
    """One digest for the rows of one id: their own if there is one, else that of all different ones."""
    return F.when(F.size(digests) == 1, digests[0]).otherwise(F.sha2(F.array_join(F.array_sort(digests), ""), 256))


def id_ranks(ids: DataFrame) -> DataFrame:
    """The word directory (tree, word, bits, before, nodes) of the ids in each tree.

    ``bits`` marks the ids of one 64-id word, ``before`` counts those in earlier words and ``nodes``
    all of the tree.  Counts are summed in groups of at most 1024 words, then of groups, and so on."""
    words = written(ids.groupBy("tree", F.shiftright("doc_id", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(doc_id & 63 AS INT))")).alias("bits")), "id-words")
    levels = [words.select("tree", F.col("word").alias("place"), F.bit_count("bits").cast("long").alias("held"))]
    while (levels[-1].groupBy("tree").count().agg(F.max("count")).first()[0] or 0) > FEW:
        levels.append(written(levels[-1].groupBy("tree", F.shiftright("place", STEP).alias("place"))
                              .agg(F.sum("held").alias("held")), "id-counts"))
    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    top = Window.partitionBy("tree")
    counted = levels.pop().select("tree", "place", F.coalesce(F.sum("held").over(earlier.partitionBy("tree")), F.lit(0)).alias("before"),
                                  F.sum("held").over(top).alias("nodes"))
    while levels:
        group = F.shiftright("place", STEP)
        inside = levels.pop().select("tree", "place", group.alias("group"), F.coalesce(
            F.sum("held").over(earlier.partitionBy("tree", group)), F.lit(0)).alias("inside"))
        counted = (inside.join(counted.withColumnRenamed("place", "group"), ["tree", "group"])
                   .select("tree", "place", (F.col("before") + F.col("inside")).alias("before"), "nodes"))
    return words.join(counted.withColumnRenamed("place", "word"), ["tree", "word"])


def _grouped(nodes: DataFrame) -> DataFrame:
    """Sixteen neighbours in one array, in order, and the digest of the node above them."""
    return (nodes.groupBy("tree", "nodes", F.shiftright("place", FAN).alias("above"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "digest", *[c for c in nodes.columns if c not in ("tree", "nodes", "place", "digest")]))).alias("slots"))
            .withColumn("digest", F.when(F.col("nodes") == 1, F.col("slots")[0]["digest"]).otherwise(
                F.sha2(F.array_join("slots.digest", ""), 256))))


def _levels(leaves: DataFrame, most: int) -> list[DataFrame]:
    """Slot arrays of every level, the leaves' first; the last level has one array per tree."""
    levels = [written(_grouped(leaves), "manifest-slots")]
    while most > 1 << FAN:
        most = (most + 15) >> FAN
        up = levels[-1].select("tree", F.shiftright(F.col("nodes") + 15, FAN).alias("nodes"), F.col("above").alias("place"), "digest")
        levels.append(written(_grouped(up), "manifest-slots"))
    return levels


def _paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves' rows with their siblings up to the root; ``roots`` has each tree's own path on from there."""
    above = roots.select("tree", F.lit(0).cast("long").alias("above"), "path", "subroot", "root")
    for level in reversed(levels):
        digests = F.col("slots.digest")
        joined = level.drop("digest").join(above, ["tree", "above"])
        at = joined.select("tree", "nodes", "path", "subroot", "root", digests.alias("digests"), F.posexplode("slots").alias("i", "slot"))
        own = F.struct(F.array_join(F.slice("digests", F.lit(1), F.col("i")), "").alias("left"),
                       F.array_join(F.slice("digests", F.col("i") + 2, F.lit(16)), "").alias("right"))
        above = at.select("tree", F.col("slot.place").alias("above"), F.when(F.col("nodes") == 1, F.col("path")).otherwise(
            F.concat(F.array(own), "path")).alias("path"), "subroot", "root", "slot")
    return above


def manifest(leaves: DataFrame) -> DataFrame:
    """One row per leaf with its source's node, the root and its siblings on the way there.

    ``leaves`` has doc_id, source, digest and any further columns, which are kept; ids are not null and
    unique within a source.  ``path`` lists, level by level, the joined digests left and right of the
    leaf's own line."""
    spark = leaves.sparkSession
    # A null source is a tree of its own, before all others.
    leaves = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    directory = id_ranks(leaves)
    most = directory.agg(F.max("nodes")).first()[0] or 0
    earlier = F.expr("bit_count(bits & ~shiftleft(-1L, CAST(doc_id & 63 AS INT)))")
    placed = (leaves.withColumn("word", F.shiftright("doc_id", 6)).join(directory, ["tree", "word"])
              .withColumn("place", F.col("before") + earlier).drop("word", "bits", "before"))
    levels = _levels(placed, most)
    subroots = levels[-1].select("tree", "digest")

    trees = written(with_row_index(subroots, ["tree"], "place"), "manifest-sources")
    count = trees.count()
    tops = _levels(trees.select(F.lit("").alias("tree"), F.lit(count).cast("long").alias("nodes"), "place", "digest", F.col("tree").alias("member")), count)
    start = tops[-1].select("tree", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    roots = _paths(tops, start).select(F.col("slot.member").alias("tree"), "path", F.col("slot.digest").alias("subroot"), "root")
    kept = [F.col("slot")[c].alias(c) for c in leaves.columns if c != "tree"]
    return _paths(levels, written(roots, "manifest-roots")).select(*kept, "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def check_copy(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Whether each document of ``docs`` is unchanged in ``copy``, by the manifest of ``docs``.

    Both have the columns doc_id, source, lang, n_chars and text, each of which may be null; others are
    ignored.  Rows with one doc_id in one source are one leaf, made of their different digests, and give
    one row.  Rows without a doc_id have no place in the manifest: they come back with their leaf alone
    and are not verified, nor are documents that the copy lacks.  An empty table gives no rows."""
    def leaves(table: DataFrame, name: str, *keys: str) -> DataFrame:
        return (table.select("doc_id", "source", leaf_digest().alias(name)).where("doc_id is not null")
                .groupBy(*keys).agg(_together(F.collect_set(name)).alias(name)))

    found = leaves(copy, "found", "doc_id", "source").withColumnRenamed("source", "found_source")
    own = leaves(docs, "digest", "doc_id", "source")
    both = written(own.join(found, (own.doc_id == found.doc_id) & own.source.eqNullSafe(F.col("found_source")), "left")
                   .select(own.doc_id, "source", "digest", "found"), "manifest-leaves")
    checked = manifest(both).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join(F.transform("path", lambda step: F.concat(step.left, step.right)), ""), 256).alias("proof_sha256"),
        folded(F.col("found"), F.col("path")).alias("folded_root"))
    nowhere = docs.where("doc_id is null").select(
        F.col("doc_id"), leaf_digest().alias("leaf"), *[F.lit(None).cast("string").alias(c) for c in ("subroot", "root", "proof_sha256", "folded_root")])
    return checked.unionByName(nowhere).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
