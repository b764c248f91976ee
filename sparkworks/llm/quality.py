"""Text quality from random-indexing word vectors and a small neural network.

Every token has a fixed sparse random index vector.  A token's word vector sums the index vectors of
its neighbours over the whole corpus, so tokens used alike end up alike.  A document is the mean and
spread of its tokens' vectors; a two-layer network, trained with numpy on a bounded sample of
labelled documents, turns it into a probability, which a temperature fitted on held-back labels
calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.languages import fold
from sparkworks.llm.shingles import blocks, run_hashes
from sparkworks.session import written

TOKENS = 1 << 12            # rows of the table of word vectors
SIZE = 32                   # numbers in a word vector
HIDDEN = 32
LABELLED = 20_000           # labelled documents that the network is trained on, chosen by a hash
PARTS = 8                   # equal stretches of a document whose extremes are features too
ACCEPTED = 0.3              # probability from which a document counts as good

_KIND = np.full(256, 1, np.int8)   # 0 white space, 1 letter, 2 digit, 3 other mark
_KIND[:128] = 3
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[48:58] = 2
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CAPITALS, _AGAIN, _NUMBER = 0, 1, 2   # tokens for words in capitals, words said twice, and digits


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the four non-zero numbers of each index vector."""
    rng = np.random.default_rng(11)
    return rng.random((TOKENS, SIZE)).argsort(axis=1)[:, :4], rng.choice([-1.0, 1.0], (TOKENS, 4))


_PLACES, _SIGNS = _index_vectors()


def tokens(text: str | None) -> np.ndarray:
    """Table rows of a text's tokens: runs of letters (case ignored), digits or marks."""
    found = []
    for codes in blocks((text or "").encode("utf-8", "surrogatepass")):
        kind = _KIND[codes]
        edges = np.concatenate(([0], np.flatnonzero(kind[1:] != kind[:-1]) + 1, [len(codes)]))
        run = np.flatnonzero(kind[edges[:-1]])
        if not len(run):
            continue
        starts, ends = edges[run], edges[run + 1]
        lower = _LOWER[codes]
        hashes = run_hashes(lower, starts, ends)
        ids = (hashes >> np.uint64(40)).astype(np.int64) % (TOKENS - 3) + 3
        capitals = np.append(0, np.cumsum(lower != codes))
        small = np.append(0, np.cumsum((codes >= 97) & (codes <= 122)))
        kinds = kind[starts]
        word = np.flatnonzero(kinds == 1)
        again = word[1:][hashes[word[1:]] == hashes[word[:-1]]]
        ids[(capitals[ends] - capitals[starts] >= 2) & (small[ends] == small[starts])] = _CAPITALS
        ids[again] = _AGAIN
        ids[kinds == 2] = _NUMBER
        found.append(ids)
    return np.concatenate(found) if found else np.empty(0, np.int64)


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(TOKENS * SIZE)
    held: list[np.ndarray] = []

    def add() -> None:
        if held:
            one, other = np.concatenate([x[1:] for x in held]), np.concatenate([x[:-1] for x in held])
            for a, b in ((one, other), (other, one)):
                sums[:] += np.bincount((a[:, None] * SIZE + _PLACES[b]).ravel(), _SIGNS[b].ravel(), len(sums))
            held.clear()

    for batch in batches:
        for text in batch.column(0):
            held.append(tokens(text.as_py()))
            if sum(map(len, held[-200:])) > 100_000 or len(held) >= 200:
                add()
    add()
    table = sums.reshape(TOKENS, SIZE)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(TOKENS)), *(pa.array(c) for c in table.T)],
                                     ["token", *(f"v{i}" for i in range(SIZE))])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """The table of word vectors, from all rows of the column ``text``."""
    names = [f"v{i}" for i in range(SIZE)]
    rows = (texts.select("text").mapInArrow(_neighbour_sums, ", ".join(["token long", *(f"{n} double" for n in names)]))
            .groupBy("token").agg(*(F.sum(n).alias(n) for n in names)).toPandas().set_index("token"))
    sums = rows.reindex(range(TOKENS), fill_value=0.0)[names].to_numpy()
    own = np.zeros((TOKENS, SIZE))
    np.put_along_axis(own, _PLACES, _SIGNS, axis=1)
    return (own / 2 + sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of a document, and the largest and smallest mean of its stretches; zeros without tokens."""
    if not len(ids):
        return np.zeros(3 * SIZE, np.float32)
    cuts = np.unique(np.arange(PARTS) * len(ids) // PARTS)
    sizes = np.diff(np.append(cuts, len(ids)))
    sums = np.zeros((len(cuts), SIZE))
    for at in range(len(cuts)):
        for begin in range(cuts[at], cuts[at] + sizes[at], 1 << 16):
            sums[at] += vectors[ids[begin:min(begin + (1 << 16), cuts[at] + sizes[at])]].sum(axis=0)
    means = sums / sizes[:, None]
    return np.concatenate([sums.sum(axis=0) / len(ids), means.max(axis=0), means.min(axis=0)]).astype(np.float32)


def pool_documents(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """Per document the features of the network as bytes."""
    held = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([pooled(tokens(t.as_py()), held.value).tobytes() for t in batch.column(1)], pa.binary())],
                ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pool, "doc_id long, features binary")


class Network:
    """Two layers: rectified hidden units, then one logistic unit with a temperature."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, rounds: int = 60, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.centre, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
        self.temperature = 1.0
        width = features.shape[1]
        self.weights = [rng.normal(0, (2 / width) ** 0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        back = rng.random(len(labels)) < 0.15  # held back for the temperature
        x, y = ((features - self.centre) / self.scale)[~back], labels[~back].astype(float)
        first, second = [0 * w for w in self.weights], [0 * w for w in self.weights]
        step = 0
        for turn in range(rounds):
            order = rng.permutation(len(y))
            for at in range(0, len(y), 128):
                part = order[at:at + 128]
                hidden = np.maximum(x[part] @ self.weights[0] + self.weights[1], 0)
                error = (1 / (1 + np.exp(-np.clip(hidden @ self.weights[2] + self.weights[3], -40, 40))) - y[part]) / len(part)
                inner = np.outer(error, self.weights[2]) * (hidden > 0)
                slopes = [x[part].T @ inner + 1e-4 * self.weights[0], inner.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
                step += 1
                rate = 3e-3 * (1 - turn / rounds) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
                for k, slope in enumerate(slopes):
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                    self.weights[k] = self.weights[k] - rate * first[k] / (second[k] ** 0.5 + 1e-8)
        if back.any():
            logits, truth = self._logits(features[back]), labels[back]
            loss = lambda t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean()
            self.temperature = min(np.geomspace(0.3, 10, 60), key=loss)

    def _logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum((features - self.centre) / self.scale @ self.weights[0] + self.weights[1], 0)
        return hidden @ self.weights[2] + self.weights[3]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._logits(features) / self.temperature, -40, 40)))


def _matrix(column: pa.Array | list) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float32).reshape(len(column), 3 * SIZE)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score and predicted for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality 0 or 1) marks some documents; null labels are ignored.  Word vectors
    come from all texts; the network is trained on at most ``LABELLED`` labelled documents.  Null and
    empty texts are scored like any other.  If the labels know no second class, every score is the
    share of label 1 (0.5 without labels).  Other columns are ignored."""
    pools = written(pool_documents(docs, word_vectors(docs)), "document-vectors")
    marked = labels.where("quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, 1.2 * LABELLED / max(1, marked.count()))   # so that tasks don't each send a whole sample
    few = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    known = (pools.join(marked.where(few), "doc_id")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED).toPandas())
    truth = known["quality"].to_numpy(int)
    if len(set(truth.tolist())) < 2:
        score = F.lit(float(truth.mean()) if len(truth) else 0.5)
        return pools.select("doc_id", score.alias("score"), (score >= ACCEPTED).cast("int").alias("predicted"))
    held = docs.sparkSession.sparkContext.broadcast(Network(_matrix(known["features"]), truth))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = held.value.probabilities(_matrix(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return (pools.mapInArrow(score, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))


def documents_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every row of ``documents``, learned from the labels of four of five folds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = fold(F.col("doc_id"), 5) == 0
    return score_quality(docs, labels.where(~held_out)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
