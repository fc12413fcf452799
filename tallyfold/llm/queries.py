"""Text operators with production settings, each exposed as ``query(spark, folder)`` over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr, lit, regexp_replace, sha2, trim

from tallyfold.llm import language_model
from tallyfold.llm.chat_format import format_chats
from tallyfold.llm.decontamination import build_contamination_report
from tallyfold.llm.html_extraction import extract_main_text, fit_weights
from tallyfold.llm.jaccard_join import link_similar_documents, with_duplicate_cluster
from tallyfold.llm.license_scan import find_licenses
from tallyfold.llm.packing import pack_documents
from tallyfold.llm.quality import evaluate_quality
from tallyfold.llm.secret_scan import find_secrets
from tallyfold.llm.substring_dedup import remove_repeated_windows
from tallyfold.queries.inputs import read_table


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, joining its blocks with single spaces."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, fit_weights(pages)).selectExpr(
        "page_id",
        "url",
        "array_join(blocks, ' ') AS text",
        "bigint(length(text)) AS n_chars",
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains benchmark items."""
    return build_contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's log10 probability with a model trained without the one-in-seven ``held_out`` split."""
    documents = read_table(spark, folder, "documents")
    held_out = expr("crc32(string(doc_id)) % 7 <=> 2")
    model = language_model.train(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.token_count).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of directly linked documents."""
    return link_similar_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the space-joined remainder."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_windows(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and token metrics, and whether it passes the quality rules."""
    base_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    fertility_columns = [
        "rule",
        "script",
        "n_tokens",
        "chars_per_token",
        "fallback_share",
        "token_entropy",
    ]
    return evaluate_quality(read_table(spark, folder, "documents")).select(
        *base_columns, *fertility_columns
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans as ``kind:start:end``, with counts and a digest of the strong matches."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    strong_kinds = ("assign", "access", "hex")
    return find_secrets(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in strong_kinds
        ),
        f"sha2({format_spans(f'filter(spans, span -> span.kind IN {strong_kinds})')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def chat_format(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and render each conversation, formatting assistant spans as ``start:end``."""
    spans_expr = (
        "transform(assistant_spans, span -> concat_ws(':', span.start, span.end))"
    )
    return format_chats(read_table(spark, folder, "conversations")).withColumns(
        {
            "roles": array_join("roles", ","),
            "assistant_spans": array_join(expr(spans_expr), ","),
        }
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence, with near-duplicates in separate sequences."""
    documents = with_duplicate_cluster(read_table(spark, folder, "documents"))
    return pack_documents(documents, cluster="cluster").drop("text_hash")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's highest-coverage licence, if any, and all its notices as ``license:start:end``."""
    best_match_expr = "array_max(transform(matches, m -> struct(m.coverage, -m.start, m.license, m.category)))"
    return find_licenses(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "bigint(size(matches)) AS n_notices",
        *(
            f"{best_match_expr}.{field} AS {field}"
            for field in ("license", "category", "coverage")
        ),
        "array_join(transform(matches, m -> concat_ws(':', m.license, m.start, m.end)), ',') AS notices",
    )
