"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the stage before it kept. Its result is written as
Parquet to the shared folder that ``spark.checkpoint.dir`` names, and read again by the next
one, so that a lost executor never makes an earlier stage run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan.llm import exact_copies, language, near_copies, packing, quality
from shelfscan.settings import StagedTables, fresh_folder, temporary_stages

# Rows that Spark hands to Python at once. Documents can be long, and with the default of
# 10,000 the batches of two tasks alone take hundreds of MB.
BATCH_ROWS = 1000


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def good_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    _bound_batches(spark)
    return quality.keep_good(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def identified_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no clear language."""
    _bound_batches(spark)
    return language.keep_identified(documents, language.language_samples(documents))


def different_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of exact copies."""
    return exact_copies.drop_exact_copies(documents)


def distinct_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of near copies."""
    _bound_batches(spark)
    return near_copies.drop_near_copies(documents)


def packed_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    _bound_batches(spark)
    return packing.pack(documents)


STAGES = [
    ("quality classifier", good_documents),
    ("language identification", identified_documents),
    ("exact deduplication", different_documents),
    ("near deduplication", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the places of their pieces.

    What a stage staged, and the documents that it read, are removed once its result is written.
    """
    documents, results = spark.read.parquet(f"{tables_dir}/documents.parquet"), StagedTables(spark)
    for name, apply in STAGES:
        with temporary_stages(spark):
            result, path = apply(spark, documents, tables_dir), fresh_folder(spark, name.replace(" ", "-"))
            result.write.parquet(path)
        results.free(documents)
        documents = results.keep(spark.read.schema(result.schema).parquet(path), path)
    return documents
