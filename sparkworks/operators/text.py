"""Text operators: bodies, tokens, counts, n-grams of characters and sequences.

Tokenising is done with built-in ``split``/``regexp`` expressions and
generators (``explode``), so it runs in generated JVM code; counts are
grouped aggregates with map-side combining.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.relational import top_n_per_group
from sparkworks.session import written

# ASCII white space: space, tab, newline, carriage return, vertical tab, form feed.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\r\\x0B\\f]+"
# One code point that is not Unicode white space (separators plus the
# white-space control characters and NEL).
NON_WHITESPACE_CHAR = "([^\\p{Z}\\t\\n\\x0B\\f\\r\\x{85}])"


def body_of(text_col: str) -> Column:
    pos = F.instr(F.col(text_col), "\n\n")
    return F.when(pos > 0, F.substring(F.col(text_col), pos + 2, F.length(text_col))).otherwise(F.lit(""))


def tokens(text: Column, pattern: str = ASCII_WHITESPACE_RUN) -> Column:
    """Array of the non-empty pieces of ``text`` between matches of ``pattern``."""
    return F.filter(F.split(text, pattern), lambda t: t != "")


def letter_words(col: str) -> Column:
    """Array of the longest runs of letters and decimal digits of any script."""
    return F.regexp_extract_all(col, F.lit(r"([\p{L}\p{Nd}]+)"))


def code_points(text: Column) -> Column:
    """Array of the code points of ``text`` as one-character strings."""
    return F.regexp_extract_all(text, F.lit("(?s)(.)"), 1)


def explode_tokens(df: DataFrame, text: Column, keep: list[str], pos: str | None = None,
                   token: str = "token", pattern: str = ASCII_WHITESPACE_RUN) -> DataFrame:
    """One row per token, optionally with its 0-based position."""
    if pos:
        return df.select(*keep, F.posexplode(tokens(text, pattern)).alias(pos, token))
    return df.select(*keep, F.explode(tokens(text, pattern)).alias(token))


def kmers(sequence: Column, k: int) -> Column:
    """Array of the L - k + 1 overlapping substrings of length k; empty when L < k."""
    n = F.length(sequence) - k + 1
    return F.when(n >= 1, F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(sequence, i, k))) \
        .otherwise(F.array().cast("array<string>"))


def neighbour_pairs(words: Column, window: int) -> Column:
    """Array of (word, neighbour) structs for neighbours up to ``window`` positions away."""
    n, pairs = F.size(words), []
    for apart in range(1, window + 1):
        long = F.greatest(n - apart, F.lit(0))
        before, after = F.slice(words, 1, long), F.slice(words, apart + 1, long)
        pairs += [F.arrays_zip(one.alias("word"), other.alias("neighbour")) for one, other in ((before, after), (after, before))]
    return F.flatten(F.array(*(p.cast("array<struct<word:string,neighbour:string>>") for p in pairs)))


POSTINGS = 1_000_000    # words of texts that one task searches


def best_texts(searches: DataFrame, postings: DataFrame, text_id: str, texts: int, n: int) -> DataFrame:
    """The ``n`` best texts that hold all words of a search, as rows (terms, rank, ``text_id``, score).

    ``searches`` has distinct ``terms``, words parted by one space; ``postings`` has one row (``text_id``,
    word, occurrences) per text and word.  A word adds its occurrences times ln((texts + 1) / (texts with
    it + 1)); ties go to the smaller id.  Texts and searches are dealt into lots.  Each task looks one lot of
    searches up in one lot of texts and keeps the best ``n`` of each, so matches are never stored in full.
    Words are numbered before that, as a number is half as much to send as a word."""
    postings = written(postings.select(text_id, "word", "occurrences"), "postings")
    used = postings.groupBy("word").agg(F.count("*").alias("used"))
    searches = written(searches.select("terms"), "terms")
    words = searches.select("terms", F.explode(F.split("terms", " ")).alias("word"), F.size(F.split("terms", " ")).alias("size"))
    value = F.log((F.lit(texts) + 1) / (F.col("used") + 1))
    known = written(used.join(words, "word", "left_semi").withColumn("number", F.monotonically_increasing_id()), "searched-words")
    rated = written(words.join(known, "word").groupBy("terms", "size").agg(
        F.array_sort(F.collect_list(F.struct("used", "word", "number", value.alias("value")))).alias("all"))
        .where(F.size("all") == F.col("size"))                  # a word that no text has ends the search
        .select("terms", "all.number", "all.value"), "searches")
    asked = known.join(rated.select(F.explode("number").alias("number")), "number", "left_semi").select("word", "number")
    held = written(postings.where(F.col(text_id).isNotNull()).join(asked, "word").select(text_id, "number", "occurrences"),
                   "searched-postings")
    tasks, rows = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions")), held.count()
    shelves = max(1, math.ceil(rows / POSTINGS), min(tasks, rows // 50_000))
    lots = max(1, math.ceil(rated.count() / POSTINGS * 10))

    def dealt(frame: DataFrame, key: str, own: str, count: int, other: str, others: int) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64(key), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).repartition(tasks, "shelf", "lot"))

    def look_up(searches: pd.DataFrame, shelf: pd.DataFrame) -> pd.DataFrame:
        number, names = pd.factorize(shelf["number"])
        order = np.lexsort((shelf[text_id], number))
        ids, times = shelf[text_id].to_numpy()[order], shelf["occurrences"].to_numpy()[order]
        ends = np.cumsum(np.bincount(number, minlength=len(names)))
        places = dict(zip(names, zip(np.append(0, ends[:-1]), ends))) if len(names) else {}
        terms, best, scores = [], [np.array([], np.int64)], [np.array([])]
        for search, words, values in zip(searches["terms"], searches["number"], searches["value"]):
            if not all(w in places for w in words):
                continue
            start, end = places[words[0]]                       # the rarest word comes first
            found, score = ids[start:end], times[start:end] * values[0]
            for word, value in zip(words[1:], values[1:]):
                start, end = places[word]
                at = np.minimum(np.searchsorted(ids[start:end], found), end - start - 1) + start
                both = ids[at] == found
                found, score = found[both], score[both] + times[at[both]] * value
            score = np.round(score, 6)
            if len(score) > n:
                likely = np.flatnonzero(score >= np.partition(score, -n)[-n])
                found, score = found[likely], score[likely]
            top = np.lexsort((found, -score))[:n]
            terms.extend([search] * len(top))
            best.append(found[top])
            scores.append(score[top])
        return pd.DataFrame({"terms": pd.Series(terms, dtype=object), text_id: np.concatenate(best), "score": np.concatenate(scores)})

    near = (dealt(rated, "terms", "lot", lots, "shelf", shelves).groupBy("shelf", "lot")
            .cogroup(dealt(held, text_id, "shelf", shelves, "lot", lots).groupBy("shelf", "lot"))
            .applyInPandas(look_up, f"terms string, {text_id} long, score double"))
    return top_n_per_group(near, ["terms"], [F.desc("score"), text_id], n).select("terms", "rank", text_id, "score")
