"""Prepare a document corpus for training, stage by stage.

Every stage takes ``(spark, docs, data_dir)``. Its result is written to shared
storage and read back as the next stage's documents, so a lost executor
never repeats an earlier stage. A stage's own tables are deleted once it has ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.bpe import encode_documents
from ratecraft.llm.decontamination import find_benchmark_passages
from ratecraft.llm.id_filter import without
from ratecraft.llm.line_dedup import remove_repeated_passages
from ratecraft.llm.minhash import near_duplicates
from ratecraft.llm.quality_rules import keep_good_documents
from ratecraft.llm.queries import table, tokenizer_file, trusted_documents
from ratecraft.session import scratch_path, stored, temporary_tables


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs, trusted_documents(table(spark, data_dir, "labels")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages out that an earlier document has; drop documents left without a word."""
    edited = remove_repeated_passages(docs).filter(r"n_removed = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))
        edited = edited.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return edited.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return without(docs, stored(near_duplicates(docs).filter("not kept").select("doc_id"), "near-copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = find_benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    return without(docs, stored(leaks.select("doc_id").distinct(), "leaks"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the remaining texts as token ids."""
    return encode_documents(docs, tokenizer_file(), ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
