"""Exact Jaccard join of documents on word shingles, and the groups that its links form.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at least
0.8.  The join finds every such link between different sets, up to links that could only join
documents which are connected already:

1. Equal sets are folded into their smallest document.
2. Similar sets must share a shingle among the first fifth of each, in any common order.  Shingles
   that many documents hold come last in that order, so widespread lines bring nothing together.
3. Every set is a point: its shingles are hashed into 256 groups, and a coordinate counts one
   group.  The overlap of two sets is at most the sum of the smaller of each two coordinates.
   Documents that share a leading shingle form the leaves of a tree of points (neighbours in size
   together, a leaf known by the largest value of each coordinate), and leaves or pairs whose bound
   is too low are passed over.
4. What is left is compared by finer points, then shingle by shingle.  Groups of many near copies are first tied
   together through a few members; only documents still apart are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.shingles import WORDS, jaccard, mix, shingle_set
from sparkworks.operators.components import connected_components
from sparkworks.session import written

PERCENT = 80            # least Jaccard similarity, in hundredths
GROUPS = 256            # coordinates of a point
FINE_GROUPS = 2048      # coordinates of the finer points that long documents need
LEAF = 32               # points in a leaf of the tree
HUBS = 4                # members of a run that all its others are compared with first
COMMON_SHINGLES = 200_000   # the most widespread shingles that are put last; changes speed only
RUN_BLOCK = 4096        # rows of a run compared in one piece; longer runs become pairs of pieces
LOTS = 4                # tasks over which the runs of one group are spread
SIEVE_BITS = 1 << 26

_FULL = 15              # a coordinate of 15 stands for 15 or more


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    for batch in batches:
        yield batch.column(0).to_pylist(), [shingle_set(t.as_py()) for t in batch.column(1)]


def _widespread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that many documents of one partition hold, with their number."""
    documents, held = 0, []
    found: dict[int, int] = {}

    def count() -> None:
        if held:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            for value, n in zip(values[counts > 1].tolist(), counts[counts > 1].tolist()):
                found[value] = found.get(value, 0) + n
            held.clear()

    for _, sets in _texts(batches):
        documents += len(sets)
        held.extend(sets)
        if sum(map(len, held)) > 4_000_000:
            count()
    count()
    least = max(4, documents // 500)
    kept = {k: v for k, v in found.items() if v >= least}
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.fromiter(kept, np.uint64, len(kept)).view(np.int64)), pa.array(list(kept.values()), pa.int64())],
        ["shingle", "documents"])


def widespread_shingles(docs: DataFrame, limit: int = COMMON_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """The most widespread shingles of all documents (sorted) and their counts, at most ``limit``."""
    rows = (docs.select("doc_id", "text").mapInArrow(_widespread, "shingle long, documents long")
            .groupBy("shingle").agg(F.sum("documents").alias("documents"))
            .orderBy(F.desc("documents"), "shingle").limit(limit).toPandas())
    shingles = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows["documents"].to_numpy(np.int64)[order]


def point(shingles: np.ndarray) -> bytes:
    """The set's group counts, two to a byte."""
    counts = np.minimum(np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=GROUPS), _FULL)
    counts = counts.astype(np.uint8)
    return (counts[::2] | counts[1::2] << 4).tobytes()


def _points(column: list[bytes]) -> np.ndarray:
    packed = np.frombuffer(b"".join(column), np.uint8).reshape(len(column), GROUPS // 2)
    counts = np.empty((len(column), GROUPS), np.uint8)
    counts[:, ::2], counts[:, 1::2] = packed & 15, packed >> 4
    return counts


def leading(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The shingles of which two similar sets share at least one."""
    size = len(shingles)
    first = size - -(-size * PERCENT // 100) + 1
    rank = np.zeros(size, np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        rank = np.where(common[at] == shingles, counts[at], 0)
    mixed = mix(shingles)
    if not rank.any():
        return shingles[np.argpartition(mixed, first - 1)[:first]]
    return shingles[np.lexsort((mixed, rank))[:first]]


def set_features(docs: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per document: set size, digest of the set, point and leading shingles."""
    held = docs.sparkSession.sparkContext.broadcast(common)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for ids, sets in _texts(batches):
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([point(s) for s in sets], pa.binary()),
                pa.array([leading(s, *held.value).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "digest", "counts", "leading"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        features, "doc_id long, n_shingles long, digest binary, counts binary, leading array<long>")


def _compatible(small: np.ndarray, large: np.ndarray) -> np.ndarray:
    """Sizes that allow the similarity: the smaller set is at least 80 % of the larger."""
    return small * 100 >= large * PERCENT


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shingle and size, those with a partner: a neighbour in the same run and of
    a compatible size."""
    last = None
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy() for i in range(3)]) if batch.num_rows else np.empty((3, 0), np.int64)
        fresh = np.ones(rows.shape[1], bool)
        if last is not None:
            rows = np.concatenate([last[0], rows], axis=1)
            fresh = np.concatenate([[not last[1]], fresh])
        if not rows.shape[1]:
            continue
        pairs = (rows[0, 1:] == rows[0, :-1]) & _compatible(rows[2, :-1], rows[2, 1:])
        keep = np.concatenate([pairs, [False]]) | np.concatenate([[False], pairs])
        last = rows[:, -1:], bool(keep[-1] or not fresh[-1])
        keep &= fresh
        yield pa.RecordBatch.from_arrays([pa.array(r[keep]) for r in rows], ["shingle", "doc_id", "n_shingles"])


def _overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Upper bound of the overlap of points: the sum of the smaller coordinates.

    Two full coordinates may both stand for more, so they make the bound useless."""
    low = np.minimum(a, b)
    return np.where((low == _FULL).any(axis=-1), np.iinfo(np.int64).max // PERCENT // 4, low.sum(axis=-1, dtype=np.int64))


def _enough(bound: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """overlap / (sizes - overlap) can reach the similarity."""
    return bound * (100 + PERCENT) >= sizes * PERCENT


def _pair_batch(left: list, right: list) -> pa.RecordBatch:
    """Each pair once, the smaller id first."""
    a = np.concatenate(left) if left else np.empty(0, np.int64)
    b = np.concatenate(right) if right else np.empty(0, np.int64)
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _hub_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each member of a run with the run's hubs, where the bound allows a link.

    Rows come sorted by shingle.  A run that goes on in the next batch keeps its hubs."""
    kept = None  # shingle, ids, sizes and points of the hubs of the run that ended the last batch
    for batch in batches:
        if not batch.num_rows:
            continue
        run, ids, sizes = (batch.column(i).to_numpy() for i in range(3))
        counts = _points(batch.column(3).to_pylist())
        starts = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
        lengths = np.diff(np.append(starts, len(run)))
        left, right, hubs = [], [], []
        for k in range(HUBS):
            order = np.lexsort((mix(ids.view(np.uint64) + np.uint64(k)), run))
            hub = order[starts]
            hub_ids, hub_sizes, hub_counts = ids[hub], sizes[hub], counts[hub]
            if kept is not None and kept[0] == run[0]:
                hub_ids[0], hub_sizes[0], hub_counts[0] = (kept[1][k][i] for i in range(3))
            hubs.append((hub_ids[-1], hub_sizes[-1], hub_counts[-1]))
            to = np.repeat(np.arange(len(starts)), lengths)
            small, large = np.minimum(sizes, hub_sizes[to]), np.maximum(sizes, hub_sizes[to])
            at = np.flatnonzero((ids != hub_ids[to]) & _compatible(small, large))
            at = at[_enough(_overlap(counts[at], hub_counts[to[at]]), small[at] + large[at])]
            left.append(ids[at])
            right.append(hub_ids[to[at]])
        kept = run[-1], hubs
        yield _pair_batch(left, right)


def _apart_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of members of a run that lie in different components, where the bound allows a link.

    Rows (run, side, doc_id, n_shingles, counts, component) come with whole runs in one partition,
    sorted by run and size.  Runs of one piece have side 0 only; of runs made of two pieces, only
    rows of different sides are paired."""
    held: list[pa.RecordBatch] = []

    def pairs(table: pa.Table) -> pa.RecordBatch:
        run, side, ids, sizes = (table.column(i).to_numpy() for i in range(4))
        component = table.column(5).to_numpy()
        counts = _points(table.column(4).to_pylist())
        edges = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1], [True]]))
        left, right = [], []

        def compare(x: np.ndarray, y: np.ndarray) -> None:
            ok = (component[x] != component[y]) & _compatible(sizes[x], sizes[y])
            ok &= (side[x] != side[y]) | (side[x] == 0)
            x, y = x[ok], y[ok]
            ok = _enough(_overlap(counts[x], counts[y]), sizes[x] + sizes[y])
            left.append(ids[x[ok]])
            right.append(ids[y[ok]])

        cuts = np.concatenate([np.arange(s, e, LEAF) for s, e in zip(edges[:-1], edges[1:])])
        ends = np.append(cuts[1:], len(run))
        leaf = np.repeat(np.arange(len(cuts)), ends - cuts)
        for shift in range(1, LEAF):
            x = np.flatnonzero(leaf[shift:] == leaf[:-shift])
            if not len(x):
                break
            compare(x, x + shift)
        largest = np.maximum.reduceat(counts, cuts, axis=0)
        small, large, owner = sizes[cuts], sizes[ends - 1], run[cuts]
        within = np.arange(LEAF)
        for step in range(1, len(cuts)):  # leaves further along their run hold larger sets
            a = np.flatnonzero((owner[step:] == owner[:-step]) & _compatible(large[:-step], small[step:]))
            if not len(a):
                break
            a = a[_enough(_overlap(largest[a], largest[a + step]), small[a] + small[a + step])]
            for part in np.array_split(a, len(a) // 64 + 1):
                x = (cuts[part, None, None] + within[:, None] + 0 * within).ravel()
                y = (cuts[part + step, None, None] + within + 0 * within[:, None]).ravel()
                ok = (x < np.repeat(ends[part], LEAF * LEAF)) & (y < np.repeat(ends[part + step], LEAF * LEAF))
                compare(x[ok], y[ok])
        return _pair_batch(left, right)

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < 50_000:
            continue
        table = pa.Table.from_batches(held)
        run = table.column(0).to_numpy()
        whole = int(np.searchsorted(run, run[-1]))  # the last run may go on
        if whole:
            yield pairs(table.slice(0, whole).combine_chunks())
            held = table.slice(whole).to_batches()
    if held and sum(b.num_rows for b in held):
        yield pairs(pa.Table.from_batches(held).combine_chunks())


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Shingle sets of the wanted documents, without moving texts.

    The wanted ids are marked in a bit array of fixed size; a document whose bit is set only by
    another's chance equality is read in vain and harmless."""
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(SIEVE_BITS))
    marks = (wanted.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    sieve = np.zeros(SIEVE_BITS // 8, np.uint8)
    for bucket, bits in marks:  # buckets of 32,768 bits, counted from 1
        sieve[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(bits, np.uint8)
    held = docs.sparkSession.sparkContext.broadcast(sieve)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((held.value[at // 8] >> (at % 8).astype(np.uint8) & 1).astype(bool)))
            sets = [shingle_set(t.as_py()) for t in batch.column(1)]
            fine = [np.minimum(np.bincount((s >> np.uint64(53)).astype(np.int64), minlength=FINE_GROUPS), 255).astype(np.uint8) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([f.tobytes() for f in fine], pa.binary())],
                ["doc_id", "shingles", "fine"])

    return docs.select(F.col("doc_id").cast("long"), "text", slot.alias("slot")).mapInArrow(read, "doc_id long, shingles binary, fine binary")


def _links(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose sets really are similar; sets move only for pairs that finer points can't part."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, FINE_GROUPS) for i in (2, 3))
            low = np.minimum(a, b)
            keep = _enough(low.sum(axis=1, dtype=np.int64), batch.column(4).to_numpy()) | (low == 255).any(axis=1)
            yield batch.select([0, 1]).filter(pa.array(keep))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                common, union = jaccard(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64))
                keep.append(common * 100 >= union * PERCENT)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def joined(rows: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(sets.select(F.col("doc_id").alias(side), F.col(column).alias(f"of_{side}"), F.octet_length("shingles").alias(f"size_{side}")), side)
        return rows.select("a", "b", "of_a", "of_b", ((F.col("size_a") + F.col("size_b")) / 8).cast("long").alias("sizes"))

    pairs = written(pairs.distinct(), "similar-by-points")
    sets = written(_sets_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))), "shingle-sets")
    close = written(joined(pairs, "fine").mapInArrow(near, "a long, b long"), "similar-by-finer-points")
    return joined(close, "shingles").mapInArrow(check, "a long, b long")


def near_document_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    ``docs`` needs the columns doc_id (whole number, not null, unique) and text; others are ignored.
    component_id is the smallest doc_id that links lead to, the document's own if it has none.
    Null texts and texts without words have no shingles and link with nothing, equal or not; texts
    of fewer than five words are one shingle.  An empty table gives an empty result.
    """
    features = written(set_features(docs, widespread_shingles(docs)), "set-features")
    leaders = features.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("leader"))
    first = written(features.join(leaders.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi")
                    .select(F.explode("leading").alias("shingle"), "doc_id", "n_shingles")
                    .repartition("shingle").sortWithinPartitions("shingle", "n_shingles")
                    .mapInArrow(_shared, "shingle long, doc_id long, n_shingles long"), "shared-shingles")
    runs = first.join(features.select("doc_id", "counts"), "doc_id").select("shingle", "doc_id", "n_shingles", "counts")

    hubs = written(_links(runs.repartition("shingle").sortWithinPartitions("shingle")
                          .mapInArrow(_hub_pairs, "a long, b long"), docs), "hub-links")
    tied = connected_components(hubs, "a", "b")

    placed = first.join(tied.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    apart = (placed.groupBy("shingle").agg(F.count("*").alias("rows"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("shingle", "low", F.ceil(F.col("rows") / RUN_BLOCK).cast("int").alias("pieces")))
    piece = F.pmod(F.xxhash64("doc_id"), F.col("pieces")).cast("int")
    rest = (placed.join(apart, "shingle").withColumn("piece", piece)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
            .join(features.select("doc_id", "counts"), "doc_id")
            .select(F.xxhash64("shingle", F.least("piece", "other"), F.greatest("piece", "other")).alias("run"),
                    F.when(F.col("piece") == F.col("other"), 0).when(F.col("piece") < F.col("other"), 1).otherwise(2).alias("side"),
                    "doc_id", "n_shingles", "counts", "component",
                    F.xxhash64("low", F.pmod("shingle", F.lit(LOTS)), F.least("piece", "other"), F.greatest("piece", "other")).alias("lot")))
    # runs of one group of near copies repeat its pairs; side by side, each pair leaves a task once
    late = _links(rest.repartition("lot").sortWithinPartitions("run", "n_shingles")
                  .mapInArrow(_apart_pairs, "a long, b long"), docs)
    groups = connected_components(hubs.unionByName(late), "a", "b").select(F.col("node").alias("leader"), "component")
    return (features.select("doc_id", "n_shingles", "digest").join(leaders, "digest", "left")
            .join(groups, "leader", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "leader", "doc_id").alias("component_id")))


def documents_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents over the whole ``documents`` table."""
    return near_document_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
