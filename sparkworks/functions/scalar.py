"""Column expressions with pinned semantics: strings, dates, numbers and vectors.

These are plain built-in Spark expressions (evaluated in generated JVM code);
each function returns named columns so that jobs can ``select`` them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkworks.sources.weblog import LOG_TIME_FORMAT


def title_columns(title: Column, category: Column, brand: Column, price: Column) -> list[Column]:
    """Case mapping, code-point length and prefix, label, digit test and price text."""
    return [
        F.lower(title).alias("lower_title"),
        F.upper(title).alias("upper_title"),
        F.char_length(title).cast("int").alias("n_chars"),
        F.substring(title, 1, 10).alias("prefix"),
        F.concat(F.trim(category), F.lit(":"), brand).alias("label"),
        title.rlike("[0-9]").alias("has_digit"),
        F.when(price.isNotNull(), F.format_string("%.2f", price)).alias("price_text"),
    ]


def log_time_columns(line: Column) -> list[Column]:
    """Bracketed time text, parsed instant, epoch milliseconds, round trip and compact stamp."""
    raw = F.when(line.rlike(r"\[[^\]]*\]"), F.regexp_extract(line, r"\[([^\]]*)\]", 1))
    ts = F.try_to_timestamp(raw, F.lit(LOG_TIME_FORMAT))
    epoch_ms = F.unix_millis(ts)
    return [
        raw.alias("raw"),
        ts.alias("ts"),
        epoch_ms.alias("epoch_ms"),
        F.timestamp_millis(epoch_ms).alias("back"),
        F.date_format(ts, "yyyyMMddHHmmss").alias("stamp"),
    ]


def price_math_columns(price: Column, volume: Column) -> list[Column]:
    """Absolute log return against 100, square root, square, truncation and widening."""
    return [
        F.abs(F.ln(price / 100)).alias("log_return_abs"),
        F.sqrt(price).alias("root"),
        F.pow(price, 2).alias("squared"),
        price.cast("bigint").alias("whole"),
        volume.cast("double").alias("volume_double"),
    ]


def vector_columns(features: Column, weights: list[float]) -> list[Column]:
    """First element, size, non-zero count, dot product with ``weights`` and sparse form."""
    present = features.isNotNull()
    w = F.array(*[F.lit(float(x)) for x in weights])
    dot = F.aggregate(F.zip_with(features, w, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
    positions = F.transform(features, lambda x, i: F.when(x != 0, i))
    return [
        F.get(features, 0).alias("first"),
        F.when(present, F.size(features)).cast("int").alias("size"),
        F.when(present, F.size(F.filter(features, lambda x: x != 0))).cast("int").alias("nonzeros"),
        F.when(present, dot).alias("dot"),
        F.when(present, F.filter(positions, lambda i: i.isNotNull())).cast("array<int>").alias("sparse_indices"),
        F.when(present, F.filter(features, lambda x: x != 0)).alias("sparse_values"),
    ]


def scale_elements(features: Column, weights: list[float]) -> Column:
    """Element-wise product of an array with a fixed weight vector."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.zip_with(features, w, lambda x, y: x * y)


def json_map_columns(json_text: Column, key: str) -> list[Column]:
    """Parse a JSON object into a string map, test for ``key``, list its entries, serialise it back."""
    m = F.from_json(json_text, "map<string,string>")
    return [
        m.alias("attributes"),
        F.when(m.isNotNull(), F.map_contains_key(m, key)).alias("has_key"),
        F.array_sort(F.map_entries(m)).alias("entries"),
        F.to_json(m).alias("json"),
    ]
