"""From raw documents to training sequences, stage by stage.

Each stage takes all documents that the one before kept. Its result is written
as Parquet and read again, so a failed run can start from any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hingewatch.llm.decontamination import remove_benchmark_passages
from hingewatch.llm.ngram_join import keep_one_per_group
from hingewatch.llm.packing import pack_documents
from hingewatch.llm.quality_score import fit_quality_model, score_quality
from hingewatch.llm.secret_scan import blank_secrets
from hingewatch.llm.storage import written
from hingewatch.sources.tables import read_table

# Documents less likely than this to be good are dropped.
LEAST_QUALITY = 0.3


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from all labels."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where(f"quality_score >= {LEAST_QUALITY}").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its word 5-grams."""
    return keep_one_per_group(docs)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return remove_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of passwords, keys and other random strings."""
    return blank_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", drop_poor_text),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_text", cut_benchmark_text),
    ("secrets", blank_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
