"""Find benchmark items inside documents, with DataFrame functions only.

A passage as long as an item can only resemble it if it keeps one of the item's anchors, a ninth of its
word pairs; those with the longest first words are taken, as few other texts hold them.  Where an anchor
occurs, a window is laid as the item would lie.  Each window gets a SimHash fingerprint.  Fingerprints
are looked up among the items' by blocks of bits: with one block more than the allowed distance,
at least one block of any two close fingerprints is equal, so no fingerprint within the radius is
missed.  Windows found that way are compared with the item shingle by shingle, repeats counted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.session import written

WORDS = 5
LEAST_SIMILARITY = 0.8
RADIUS = 20     # at a similarity of 0.8, fingerprints differ in 10 bits, give or take 3


def given(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it.

    The optimiser may otherwise put its whole expression where a lambda reads it, once per element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Lower-cased words between white space; an empty array for null and blank texts."""
    plain = F.btrim(F.lower(text), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(plain) > 0, F.split(plain, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>"))


def shingle_hashes(words: Column, size: int) -> Column:
    """Hash of every run of ``size`` words, in order."""
    def hashes(w: Column) -> Column:
        count = F.size(w) - size + 1
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size))))
                      ).otherwise(F.array().cast("array<bigint>"))
    return given(words, hashes)


def simhash(hashes: Column) -> Column:
    """64 bits, each the majority of that bit over all hashes."""
    def bit(own: Column, b: Column) -> Column:
        votes = F.aggregate(own, F.lit(0), lambda total, h: total + F.getbit(h, b) * 2 - 1)
        return F.when(votes > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), b)).otherwise(F.lit(0).cast("bigint"))
    return given(hashes, lambda own: F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda total, b: total.bitwiseOR(bit(own, b))))


def blocks(fingerprint: Column) -> Column:
    """The fingerprint in RADIUS + 1 blocks of bits, each with its number."""
    borders = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << (b - a)) - 1).alias("bits"))
                     for i, (a, b) in enumerate(zip(borders, borders[1:]))))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared shingles over all shingles, repeats counted as often as they occur."""
    times = lambda x, hashes: F.size(F.filter(hashes, lambda h: h == x))
    shared = given(F.struct(a.alias("a"), b.alias("b")), lambda two: F.aggregate(
        F.array_distinct(two["a"]), F.lit(0), lambda total, x: total + F.least(times(x, two["a"]), times(x, two["b"]))))
    return given(shared, lambda n: n / (F.size(a) + F.size(b) - n))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Items with their shingles, fingerprint and anchors.

    Two windows of n shingles with a similarity of 0.8 differ in at most a ninth of them, and every
    pair of neighbouring words that is missing costs at least one; one pair more than that are anchors.
    An item of one word has that word as its anchor."""
    size = F.least(F.size("words"), F.lit(WORDS))
    hashes = F.coalesce(*(F.when(size == k, shingle_hashes(F.col("words"), k)) for k in range(1, WORDS + 1)))
    lost = (1 - LEAST_SIMILARITY) / (1 + LEAST_SIMILARITY)
    pairs = F.filter(F.transform("words", lambda w, i: F.struct((-F.length(w)).alias("length"), w.alias("word"), i.alias("place"), F.get("words", i + 1).alias("next"))),
                     lambda pair: pair["next"].isNotNull() | (F.size("words") == 1))
    return (benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
            .select("item_id", size.alias("size"), hashes.alias("hashes"), F.array_sort(pairs).alias("longest"))
            .select("item_id", "size", "hashes", F.size("hashes").alias("length"), simhash(F.col("hashes")).alias("fingerprint"),
                    F.slice("longest", F.lit(1), F.floor(F.size("hashes") * lost + 1e-9).cast("int") + 1).alias("anchors")))


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row (doc_id, item_id, start_word, similarity) per document and item that it holds.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.  Words are
    compared in lower case.  Null and blank texts hold nothing, null and blank items are never found;
    items under five words count as one shingle and must occur whole.  Of several places, the most
    similar and then the first is given."""
    items = written(benchmark_items(benchmark), "benchmark-items")
    anchors = written(items.select("size", "length", F.explode("anchors").alias("anchor"))
                      .select("size", "length", "anchor.word", "anchor.next", "anchor.place").distinct(), "benchmark-anchors")
    spots = written(docs.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("at", "word")).join(anchors, "word")
                    .select("doc_id", "size", "length", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), (F.col("at") + 1).alias("after"), "next")
                    .groupBy("doc_id").agg(F.collect_set(F.struct("size", "length", "start", "after", "next")).alias("spots")), "benchmark-spots")

    hashes = F.coalesce(*(F.when(F.col("spot.size") == k, shingle_hashes(F.col("words"), k)) for k in range(1, WORDS + 1)))
    whole = given(F.struct(words_of(F.col("text")).alias("words"), "spots"), lambda row: F.struct(row["words"].alias("words"), F.array_distinct(F.transform(
        F.filter(row["spots"], lambda s: s["next"].isNull() | (F.get(row["words"], s["after"]) == s["next"])),
        lambda s: F.struct(s["size"].alias("size"), s["length"].alias("length"), s["start"].alias("start")))).alias("spots")))
    windows = written(
        docs.select("doc_id", "text").join(spots, "doc_id").select("doc_id", whole.alias("row")).select("doc_id", "row.words", F.explode("row.spots").alias("spot"))
        .select("doc_id", "spot.*", F.slice("words", F.col("spot.start") + 1, F.col("spot.length") + F.col("spot.size") - 1).alias("words"))
        .withColumn("spot", F.struct("size")).select("doc_id", "length", "start", hashes.alias("window"))
        .withColumn("fingerprint", simhash(F.col("window"))), "benchmark-windows")

    differ = F.col("theirs").bitwiseXOR(F.col("fingerprint"))
    theirs = items.select("item_id", "length", F.col("fingerprint").alias("theirs"), F.explode(blocks(F.col("fingerprint"))).alias("key"))
    close = (windows.select("length", "fingerprint").distinct().withColumn("key", F.explode(blocks(F.col("fingerprint"))))
             .join(theirs, ["length", "key"]).where(F.bit_count(differ) <= RADIUS).select("length", "fingerprint", "item_id").distinct())
    similarity = weighted_similarity(F.col("hashes"), F.col("window"))
    return (windows.join(close, ["length", "fingerprint"]).join(items.select("item_id", "hashes"), "item_id")
            .select("doc_id", "item_id", F.col("start").alias("start_word"), similarity.alias("similarity"))
            .where(F.col("similarity") >= LEAST_SIMILARITY)
            .groupBy("doc_id", "item_id").agg(F.min(F.struct(-F.col("similarity"), "start_word")).alias("best"))
            .select("doc_id", "item_id", "best.start_word", (-F.col("best.col1")).alias("similarity")))


def benchmark_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return contaminated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
