"""Language of whole texts by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of its letter 1-, 2- and 3-grams, hashed into a fixed number of
dimensions.  Each language has a few centroids, found by k-means, so that different kinds of text in
one language don't blur into one.  The nearest centroid by cosine names the language; a text further
from it than the centroid's own texts are is marked as out of reach.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 1 << 13
CENTROIDS = 4               # per language
TEXTS_PER_LANGUAGE = 400    # labelled texts that the centroids of a language are fitted on
MOST_TEXTS = 20_000         # of all languages together
UNKNOWN = "und"
CHARACTERS = 1 << 20        # handled at a time

_STEP, _SPREAD = np.uint32(2654435761), np.uint32(2246822519)


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the n-grams of a text's letters, words set apart by one space; null without letters."""
    counts = np.zeros(DIMENSIONS, np.int64)
    found = False
    for at in range(0, len(text or ""), CHARACTERS):
        part = text[at:at + CHARACTERS].lower().encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        found = True
        keep = letter.copy()
        keep[1:] |= letter[:-1]  # one character after each word stays, as its border
        codes = np.concatenate([[np.uint32(32)], np.where(letter, codes, np.uint32(32))[keep], [np.uint32(32)]]).astype(np.uint32)
        grams = np.zeros(len(codes), np.uint32)
        for n in range(3):
            grams = (grams[:len(codes) - n] * _STEP + codes[n:]) * _SPREAD
            grams ^= grams >> np.uint32(15)
            counts += np.bincount(grams >> np.uint32(19), minlength=DIMENSIONS)
    return counts if found else None


def _vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = counts * idf
    return (vector / max(np.linalg.norm(vector), 1e-12)).astype(np.float32)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, texts = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            if (counts := gram_counts(text.as_py())) is not None:
                held += counts > 0
                texts += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.append(texts, held))], ["gram", "texts"])


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every dimension over all rows of the column ``text``."""
    rows = (texts.select("text").mapInArrow(_document_counts, "gram long, texts long")
            .groupBy("gram").agg(F.sum("texts").alias("texts")).toPandas().set_index("gram")["texts"])
    held = rows.reindex(range(-1, DIMENSIONS), fill_value=0).to_numpy()
    return np.log((1 + held[0]) / (1 + held[1:])) + 1


def _fit_language(rows: pd.DataFrame, idf: np.ndarray) -> pd.DataFrame:
    counts = [c for c in map(gram_counts, rows.sort_values("doc_id")["text"]) if c is not None]
    if not counts:
        return pd.DataFrame({"lang": [], "centroid": [], "reach": []})
    vectors = np.stack([_vector(c, idf) for c in counts])
    centroids = vectors[np.random.default_rng(0).permutation(len(vectors))[:CENTROIDS]]
    for _ in range(15):
        home = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[home == k].sum(axis=0) if (home == k).any() else c for k, c in enumerate(centroids)])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    near = vectors @ centroids.T
    home = near.argmax(axis=1)
    reach = [float(near[home == k, k].min()) if (home == k).any() else 1.0 for k in range(len(centroids))]
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in centroids], "reach": reach})


def fit_centroids(docs: DataFrame) -> tuple[np.ndarray, pd.DataFrame]:
    """Frequencies over all texts of ``docs`` and centroids of each non-null ``lang``.

    Centroids are fitted on at most ``TEXTS_PER_LANGUAGE`` texts of a language, chosen by a hash."""
    idf = inverse_frequencies(docs)
    chosen = (docs.where("lang is not null and text is not null")
              .selectExpr("doc_id", "lang", "row_number() over (partition by lang order by xxhash64(doc_id), doc_id) as place")
              .where(F.col("place") <= TEXTS_PER_LANGUAGE).orderBy("place", "lang").limit(MOST_TEXTS).select("doc_id").distinct())
    few = docs.sparkSession.createDataFrame(chosen.toPandas().astype("int64"), "doc_id long")  # at most MOST_TEXTS ids
    centroids = (docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
                 .join(F.broadcast(few), "doc_id", "left_semi").groupBy("lang")
                 .applyInPandas(lambda rows: _fit_language(rows, idf), "lang string, centroid binary, reach double").toPandas())
    return idf, centroids.sort_values(["lang", "centroid"], ignore_index=True)


def identify_languages(docs: DataFrame, model: tuple[np.ndarray, pd.DataFrame]) -> DataFrame:
    """One row per text of (doc_id, text): doc_id, lang_pred, score and within_reach.

    ``score`` is the cosine with the nearest centroid.  Null texts and texts without letters get
    ``und`` and 0, as does everything if the model has no language."""
    idf, centroids = model
    held = docs.sparkSession.sparkContext.broadcast((
        idf, centroids["lang"].tolist(), centroids["reach"].to_numpy(float),
        np.frombuffer(b"".join(centroids["centroid"]), np.float32).reshape(-1, DIMENSIONS)))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, languages, reach, matrix = held.value
        for batch in batches:
            names, scores, within = [], [], []
            for text in batch.column(1):
                counts = gram_counts(text.as_py())
                if counts is None or not languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    within.append(False)
                    continue
                near = matrix @ _vector(counts, idf)
                best = int(near.argmax())
                names.append(languages[best])
                scores.append(float(min(max(near[best], 0), 1)))
                within.append(bool(near[best] >= reach[best]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(within, pa.bool_())],
                                             ["doc_id", "lang_pred", "score", "within_reach"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double, within_reach boolean")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id written as text."""
    return F.crc32(doc_id.cast("string")) % folds


def documents_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every row of ``documents``, learned from three of four folds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    return (identify_languages(docs, fit_centroids(docs.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "within_reach"))
