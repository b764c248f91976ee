"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and
read again as the next stage's ``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.decontamination import contaminated_passages
from sparkworks.llm.near_documents import near_document_groups
from sparkworks.llm.packing import pack_with_checksums, word_tokenizer
from sparkworks.llm.personal_data import redacted
from sparkworks.llm.quality import score_quality
from sparkworks.session import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scores = score_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.join(scores.where("predicted = 0").select("doc_id"), "doc_id", "left_anti")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return docs.join(near_document_groups(docs).where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    found = contaminated_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(written(found.select("doc_id").distinct(), "contaminated-documents"), "doc_id", "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    return redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return pack_with_checksums(docs, word_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_documents),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
