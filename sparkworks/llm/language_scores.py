"""How likely texts are under an n-gram model of the corpus they belong to.

The model is never in one place.  Texts are kept in lots of a few million tokens.  Each lot sends the
hashes of its own n-grams to buckets, where the counts of all lots are added, and gets the totals back.
From these it builds a trie of just the n-grams that its texts ask for, and scores them with it, so
memory is bounded by the size of a lot while the counts cover all texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.ngram_trie import Trie
from sparkworks.llm.shingles import mix, word_hashes
from sparkworks.session import written

ORDER = 3
PRIOR = 1.5                 # a context seen c times counts as prior * c ** 0.9 tokens more, dealt as in the shorter context
GROWTH = 0.9
LOT_TOKENS = 1_000_000
BUCKET_TOKENS = 1_000_000
APART = 20                  # two n-grams share a key with a chance of 2 ** -20; single words practically never

_ODD = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(0x2545F4914F6CDD1D)  # follows the last word of each text

LOTS = "lot long, doc_ids binary, held_out binary, lengths binary, vocabulary binary, tokens binary, n long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values).tobytes(), "zstd", asbytes=True)


def _unpack(raw: bytes, kind: type, count: int) -> np.ndarray:
    size = np.dtype(kind).itemsize * count
    return np.frombuffer(pa.decompress(raw, size, "zstd", asbytes=True) if size else b"", kind)


def _to_lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words, frequent words first."""
    lot = TaskContext.get().partitionId() << 32
    ids: list[int] = []
    held: list[bool] = []
    texts: list[np.ndarray] = []
    size = 0

    def close() -> pa.RecordBatch:
        vocabulary, tokens, counts = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        present = np.array([i is not None for i in ids])
        numbers = np.stack([np.array([i or 0 for i in ids], np.int64), present])
        row = {"lot": lot, "doc_ids": numbers.tobytes(), "held_out": np.array(held, bool).tobytes(),
               "lengths": np.array([len(t) for t in texts], np.int64).tobytes(),
               "vocabulary": vocabulary[order].tobytes(), "tokens": _pack(rank[tokens]), "n": size}
        return pa.RecordBatch.from_pylist([row])

    for batch in batches:
        for doc_id, text, out in zip(*(column.to_pylist() for column in batch.columns)):
            words = word_hashes(text)
            if texts and size + len(words) > LOT_TOKENS:
                yield close()
                lot += 1
                ids, held, texts, size = [], [], [], 0
            ids.append(doc_id)
            held.append(bool(out))
            texts.append(np.append(words, _END))
            size += len(words) + 1
    if texts:
        yield close()


def _pack_rising(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, high bytes together."""
    return _pack(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T)


def _unpack_rising(raw: bytes, count: int) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(_unpack(raw, np.uint8, 8 * count).reshape(8, -1).T).view(np.uint64).ravel())


class _Lot:
    """The n-grams of one lot: per order, its distinct ones by context and word, and that at each token."""

    def __init__(self, row: dict, order: int, corpus: int):
        self.ids, present = np.frombuffer(row["doc_ids"], np.int64).reshape(2, -1)
        self.present = present.astype(bool)
        self.held_out = np.frombuffer(row["held_out"], bool)
        self.lengths = np.frombuffer(row["lengths"], np.int64)
        self.tokens = _unpack(row["tokens"], np.uint32, row["n"]).astype(np.int32)
        words = np.frombuffer(row["vocabulary"], np.uint64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.parents, self.words = [np.zeros(len(words), np.int32)], [np.arange(len(words), dtype=np.int32)]
        self.at = [self.tokens]                         # the n-gram that ends at each token, -1 if it would start before its text
        cut = np.uint64(max(1, 64 - APART - (order * corpus).bit_length()))  # shorter keys travel lighter
        hashes = [words]
        for _ in range(1, order):
            before = np.roll(self.at[-1], 1)
            before[self.starts] = -1
            inside = before >= 0
            pairs, number = np.unique(before[inside] * np.int64(len(words)) + self.tokens[inside], return_inverse=True)
            self.at.append(np.full(len(self.tokens), -1, np.int32))
            self.at[-1][inside] = number
            self.parents.append((pairs // len(words)).astype(np.int32))
            self.words.append((pairs % len(words)).astype(np.int32))
            hashes.append(mix(hashes[-1][self.parents[-1]] * _ODD + words[self.words[-1]]))
        self.sizes = [len(h) for h in hashes]
        self.keys = np.concatenate([mix(words) | np.uint64(1), *[h >> cut << cut for h in hashes[1:]]])  # odd for words alone
        self.order = np.argsort(self.keys).astype(np.int32)

    def counts(self) -> np.ndarray:
        """How often each n-gram stands in the texts to learn from."""
        learn = np.repeat(~self.held_out, self.lengths)
        return np.concatenate([np.bincount(at[learn & (at >= 0)], minlength=n) for at, n in zip(self.at, self.sizes)])

    def borders(self, buckets: int) -> np.ndarray:
        """Where each bucket's part of the sorted keys starts and ends."""
        edges = [(b << 64) // buckets for b in range(1, buckets)]
        return np.concatenate([[0], np.searchsorted(self.keys[self.order], np.array(edges, np.uint64)), [len(self.keys)]]).astype(np.int64)

    def score(self, totals: np.ndarray, tokens: int, distinct: int, prior: float) -> pa.RecordBatch:
        """Scores of the lot's texts from the counts of all texts."""
        count = np.split(totals, np.cumsum(self.sizes)[:-1])
        chance = (count[0] + 1) / (tokens + distinct + 1)
        alone = np.log10(chance)
        seen = count[0] > 0
        added = prior * np.maximum(count[0], 1) ** GROWTH
        trie = Trie(seen, np.log10(added / (count[0] + added)))
        numbers = np.cumsum(seen) - 1
        for n in range(1, len(count)):
            shorter = np.zeros(self.sizes[n], np.int32)  # the same words without the first
            inside = self.at[n] >= 0
            shorter[self.at[n][inside]] = self.at[n - 1][inside]
            context = self.parents[n]
            chance = (count[n] + added[context] * chance[shorter]) / (count[n - 1] + added)[context]
            added = prior * np.maximum(count[n], 1) ** GROWTH
            seen = count[n] > 0
            trie.add_level(numbers[context[seen]], self.words[n][seen], np.log10(chance[seen]),
                           np.log10(added[seen] / (count[n][seen] + added[seen])))
            numbers = np.cumsum(seen) - 1
        scores = trie.score(self.tokens, self.starts, alone[self.tokens])

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, self.starts)
        return pa.RecordBatch.from_arrays([
            pa.array(self.ids, mask=~self.present), pa.array(self.held_out), pa.array(self.lengths),
            pa.array(per_text((count[0] > 0)[self.tokens].astype(np.int64))), pa.array(per_text(alone[self.tokens])),
            pa.array(per_text(scores))], ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _add_up(table: pa.Table) -> pa.Table:
    """The counts of one bucket added over all lots, handed back to each lot in its own order."""
    sizes = table["size"].to_numpy()
    keys = np.concatenate([_unpack_rising(raw.as_py(), n) for raw, n in zip(table["keys"], sizes)])
    counts = np.concatenate([_unpack(raw.as_py(), np.uint32, n) for raw, n in zip(table["counts"], sizes)])
    distinct, number = np.unique(keys, return_inverse=True)
    totals = np.bincount(number, counts, minlength=len(distinct)).astype(np.int64)
    word = (distinct & np.uint64(1)).astype(bool)
    parts = np.split(totals[number], np.cumsum(sizes)[:-1])
    return pa.table({"lot": table["lot"], "bucket": table["bucket"], "size": table["size"], "totals": pa.array([_pack(p) for p in parts], pa.binary()),
                     "tokens": pa.array([int(totals[word].sum())] * len(sizes)), "distinct": pa.array([int((totals[word] > 0).sum())] * len(sizes))})


def score_texts(docs: DataFrame, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, held_out): how likely its text is, in log10.

    The model counts the n-grams of all texts that aren't held out.  Words are lower-cased (A-Z) runs
    without white space; each text ends with a token of its own, so null and empty texts are one token
    long.  ``base_score`` takes every token by itself, with one added to all counts; ``score`` looks at
    the ``order`` - 1 tokens before it, mixing in each shorter context by a share that shrinks
    slowly as the longer one is seen more often.  ``n_known`` counts the tokens that the model has seen, ``train_tokens`` all it was given.
    A null ``held_out`` counts as false; repeated rows and null ids are scored like others; an empty
    table gives no rows."""
    spark = docs.sparkSession
    lots = written(docs.select(F.col("doc_id").cast("long"), "text", F.col("held_out").cast("boolean")).mapInArrow(_to_lots, LOTS), "token-lots")
    corpus = lots.agg(F.sum("n")).first()[0] or 0
    buckets = max(1, math.ceil(corpus / BUCKET_TOKENS))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            lot = _Lot(row, order, corpus)
            keys, counts, borders = lot.keys[lot.order], lot.counts()[lot.order].astype(np.uint32), lot.borders(buckets)
            parts = list(zip(borders[:-1].tolist(), borders[1:].tolist()))
            yield pa.RecordBatch.from_arrays([
                pa.array([row["lot"]] * buckets), pa.array(range(buckets), pa.int32()), pa.array([b - a for a, b in parts], pa.int64()),
                pa.array([_pack_rising(keys[a:b]) for a, b in parts]), pa.array([_pack(counts[a:b]) for a, b in parts])],
                ["lot", "bucket", "size", "keys", "counts"])

    totals = written(lots.mapInArrow(send, "lot long, bucket int, size long, keys binary, counts binary").groupBy("bucket").applyInArrow(
        _add_up, "lot long, bucket int, size long, totals binary, tokens long, distinct long"), "ngram-totals")
    per_bucket = totals.groupBy("bucket").agg(F.first("tokens").alias("tokens"), F.first("distinct").alias("distinct"))
    tokens, distinct = (n or 0 for n in per_bucket.agg(F.sum("tokens"), F.sum("distinct")).first())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            lot = _Lot(row, order, corpus)
            found = np.empty(len(lot.keys), np.int64)
            found[lot.order] = np.concatenate([_unpack(p["totals"], np.int64, p["size"]) for p in row["parts"]])
            yield lot.score(found, tokens, distinct, prior)

    parts = totals.groupBy("lot").agg(F.array_sort(F.collect_list(F.struct("bucket", "size", "totals"))).alias("parts"))
    return lots.join(parts, "lot").mapInArrow(score, SCORES).withColumn("train_tokens", F.lit(tokens).cast("long"))


def documents_by_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` scored by a model of those whose number's checksum leaves a remainder other than 2 by 7."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs.select("doc_id", "text", held_out.alias("held_out"))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
