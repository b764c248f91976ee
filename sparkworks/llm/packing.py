"""Pack tokenised documents into training sequences with next to no padding.

Each task tokenises its documents and packs them in lots of a few million tokens, so nothing is
shuffled and memory stays bounded.  Within a lot, whole windows are cut off long documents; for the
rest, short combinations of lengths that fill a window exactly are enumerated, and non-negative
least squares finds how often to repeat each so that the lot's length histogram is used up.  What
rounding leaves over is laid end to end and cut at window borders; the last tokens form sequences
whose lengths are powers of two.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.word_tokens import word_tokens

WINDOW = 2048
END_OF_DOCUMENT = 1
LOT_TOKENS = 6_000_000
FREQUENT_LENGTHS = 48       # lengths from which combinations of three are built
ROUNDS = 300

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def combinations(histogram: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Rows of three lengths (0 for none) that add up to the window, from lengths in the histogram."""
    held = np.flatnonzero(histogram)
    pairs = held[(held * 2 <= window) & (histogram[window - held] > 0)]
    rows = [np.stack([pairs, window - pairs, 0 * pairs], axis=1)]
    frequent = np.sort(held[np.argsort(-histogram[held], kind="stable")[:FREQUENT_LENGTHS]])
    a, b = (x.ravel() for x in np.meshgrid(frequent, frequent, indexing="ij"))
    c = window - a - b
    ok = (a <= b) & (c > 0)
    a, b, c = a[ok], b[ok], c[ok]
    ok = histogram[c] > 0
    rows.append(np.unique(np.sort(np.stack([a[ok], b[ok], c[ok]], axis=1), axis=1), axis=0)[:, ::-1])
    return np.concatenate(rows).astype(np.int64)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the histogram, by
    accelerated projected gradient steps, rounded down and held to what is there."""
    if not len(combos):
        return np.zeros(0, np.int64)
    used = combos > 0
    rows, cols = combos[used], np.nonzero(used)[0]
    at_most = np.bincount(rows, minlength=len(histogram)).max() * 3.0  # bounds the largest eigenvalue
    x = ahead = np.zeros(len(combos))
    momentum = 1.0
    for _ in range(ROUNDS):
        left = histogram - np.bincount(rows, ahead[cols], minlength=len(histogram))
        new = np.maximum(ahead + np.bincount(cols, left[rows], minlength=len(combos)) / at_most, 0)
        step = (1 + np.sqrt(1 + 4 * momentum * momentum)) / 2
        ahead, x, momentum = new + (momentum - 1) / step * (new - x), new, step
    counts, left = np.zeros(len(combos), np.int64), histogram.astype(np.int64).copy()
    for k in np.argsort(-x, kind="stable"):
        if x[k] < 0.5:
            break
        lengths, times = np.unique(combos[k][combos[k] > 0], return_counts=True)
        counts[k] = min(int(round(x[k])), int((left[lengths] // times).min()))
        left[lengths] -= counts[k] * times
    return counts


def arrange(sizes: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover documents of these sizes."""
    pieces, sequence = [], 0
    by_length: dict[int, list[int]] = {}
    for document, size in enumerate(sizes.tolist()):
        for start in range(0, size - window + 1, window):
            pieces.append((document, start, window, sequence, 0))
            sequence += 1
        if size % window:
            by_length.setdefault(size % window, []).append(document)
    histogram = np.zeros(window + 1, np.int64)
    for length, documents in by_length.items():
        histogram[length] = len(documents)
    combos = combinations(histogram, window)
    for combo, count in zip(combos.tolist(), repeat_counts(combos, histogram).tolist()):
        for _ in range(count):
            offset = 0
            for length in combo:
                if length:
                    document = by_length[length].pop()
                    pieces.append((document, int(sizes[document]) - length, length, sequence, offset))
                    offset += length
            sequence += 1
    rest = [(d, length) for length in sorted(by_length, reverse=True) for d in by_length[length]]
    left = sum(length for _, length in rest)
    room, offset = 0, 0
    for document, length in rest:
        start = int(sizes[document]) - length
        while length:
            if not room:  # open the next sequence: a whole window, or the largest power of two that fills
                room = window if left >= window else 1 << (left.bit_length() - 1)
                offset, sequence = 0, sequence + 1
            part = min(room, length)
            pieces.append((document, start, part, sequence - 1, offset))
            start, length, room, offset, left = start + part, length - part, room - part, offset + part, left - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, lot_tokens: int = LOT_TOKENS) -> DataFrame:
    """One row per piece of a document: which of its tokens lie where in which sequence.

    ``docs`` has doc_id and text; other columns are ignored.  Every document ends with an end id, so
    null and empty texts are one token long.  ``ids`` holds the piece's token ids as little-endian
    unsigned 32-bit numbers; sequence numbers are unique, not consecutive.  An empty table gives no rows."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())  # as large as its vocabulary

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer.value)
        first = TaskContext.get().partitionId() << 36
        held_ids: list[int] = []
        held: list[np.ndarray] = []
        tokens = 0

        def lot() -> Iterator[pa.RecordBatch]:
            nonlocal first
            pieces = arrange(np.array([len(x) for x in held], np.int64), window)
            for at in range(0, len(pieces), 4096):
                part = pieces[at:at + 4096]
                document, start, length, sequence, offset = np.array(part, np.int64).T
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.array(held_ids, np.int64)[document]), pa.array(start), pa.array(length),
                    pa.array([held[d][s:s + n].tobytes() for d, s, n, _, _ in part], pa.binary()),
                    pa.array([len(held[d]) for d in document.tolist()], pa.int64()), pa.array(sequence + first), pa.array(offset),
                ], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            first += 1 + max((p[3] for p in pieces), default=0)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1).to_pylist())):
                held_ids.append(doc_id)
                held.append(np.append(ids, np.uint32(END_OF_DOCUMENT)))
                tokens += len(held[-1])
                if tokens >= lot_tokens:
                    yield from lot()
                    held_ids.clear()
                    held.clear()
                    tokens = 0
        yield from lot()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def pack_with_checksums(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The packing plan with a checksum in place of the ids themselves."""
    return pack_documents(docs, tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def word_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packing plan of the whole ``documents`` table."""
    return pack_with_checksums(spark.read.parquet(f"{data_dir}/documents.parquet"), word_tokenizer())
