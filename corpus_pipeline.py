"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is written as Parquet to the directory set by
``spark.checkpoint.dir`` and read back, so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfold.llm.decontamination import drop_contaminated
from tallyfold.llm.jaccard_join import drop_near_duplicates
from tallyfold.llm.packing import pack_documents
from tallyfold.llm.quality import drop_low_quality
from tallyfold.llm.secret_scan import redact_secrets
from tallyfold.queries.inputs import read_table
from tallyfold.session import scratch_folder
from tallyfold.sources import files


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outside the tokenizer fertility range for their language."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` to match. No documents are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all remaining tokens into training sequences, returning one row per document chunk."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = files.materialize_parquet(
            stage(spark, docs, sf_dir), f"{checkpoint_dir}/{name}"
        )
    return docs
