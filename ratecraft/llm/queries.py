"""The corpus operators applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.bpe import encode_documents
from ratecraft.llm.decontamination import find_benchmark_passages
from ratecraft.llm.filter_audit import audit_filters
from ratecraft.llm.grading import grade_documents
from ratecraft.llm.hmm import score_texts
from ratecraft.llm.licenses import scan_licenses
from ratecraft.llm.line_dedup import remove_repeated_passages
from ratecraft.llm.minhash import near_duplicates
from ratecraft.llm.page_text import extract_texts
from ratecraft.llm.quality_rules import apply_quality_rules
from ratecraft.llm.token_alignment import align_tokens
from ratecraft.llm.warc import archive_round_trip
from ratecraft.sources import table_path


TEXTS_PER_BATCH = 1000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder. Texts are long, so Arrow batches of this session get fewer rows than usual."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_documents(labels: DataFrame) -> DataFrame:
    return labels.filter("quality = 1 and toxic = 0").select("doc_id")


def grades(labels: DataFrame) -> DataFrame:
    """Grade 0: toxic, 1: of low quality, 2: good."""
    return labels.select("doc_id", F.expr("if(toxic = 1, 0, if(quality = 0, 1, 2))").alias("grade"))


def bpe_codes(spark, data_dir):
    return encode_documents(table(spark, data_dir, "documents"), tokenizer_file())


def quality_grades(spark, data_dir):
    return grade_documents(table(spark, data_dir, "documents"), grades(table(spark, data_dir, "labels")))


def benchmark_passages(spark, data_dir):
    return find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_archives(spark, data_dir):
    return archive_round_trip(table(spark, data_dir, "pages"))


def quality_rules(spark, data_dir):
    return apply_quality_rules(table(spark, data_dir, "documents"),
                               trusted_documents(table(spark, data_dir, "labels")))


def license_labels(spark, data_dir):
    return scan_licenses(table(spark, data_dir, "documents"))


def duplicate_groups(spark, data_dir):
    return near_duplicates(table(spark, data_dir, "documents"))


def passage_dedup(spark, data_dir):
    return remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))


def language_model_scores(spark, data_dir):
    return score_texts(table(spark, data_dir, "documents"))


def token_links(spark, data_dir):
    return align_tokens(table(spark, data_dir, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))


def filter_overlaps(spark, data_dir):
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def page_texts(spark, data_dir):
    return extract_texts(table(spark, data_dir, "pages"))
