"""Quality rules based on tokeniser fertility.

Public tokenisers are trained on large amounts of clean text, so they produce unusually many tokens for garbled or
decorated words, use byte fallback on noise, and repeat a few tokens on lists and filler. Typical values vary by
language and script, so each document is checked against thresholds relative to its own group's medians.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, median, struct, when

from tallyfold.llm import tokenizers
from tallyfold.llm.tables import select_id_and_text, filter_by_document_keys, text_hash
from tallyfold.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    run_start_mask,
    segment_sums,
    slice_batches,
    hash_windows,
)
from tallyfold.operators.bounded import broadcast_if_small
from tallyfold.session import checkpoint, ensure_min_partitions

# Unicode scripts that get their own thresholds.
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Hangul",
    "Hiragana",
    "Han",
)
_SCRIPT_NAMES = np.array(["None", *SCRIPTS, "Other"])
_SCRIPT_PATTERN = "|".join([*(rf"(\p{{{script}}})" for script in SCRIPTS), r"(\p{L})"])
_REPEAT_NGRAM_SIZE = 3
_METRICS_SCHEMA = (
    "doc_id long, text_hash long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, script string, fallback_share double, n_tokens long, chars_per_token double, "
    "token_entropy double"
)


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds and the allowed deviation from a document's group medians.

    Bands are lower and upper multipliers of the median; the fallback share may instead exceed its median by a fixed
    amount. A language with fewer than ``min_group`` documents in a script falls back to that script's medians.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    chars_per_token_band: tuple[float, float] = (0.8, 2.0)
    entropy_band: tuple[float, float] = (0.82, 1.6)
    max_extra_fallback: float = 0.1
    min_group: int = 10


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    language: str | None = "lang",
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Return each row's :func:`compute_metrics` columns, ``base_failed``, the first failed ``rule`` and ``kept``.

    Medians are computed over all documents that pass the base rules, including duplicate rows. Null and empty texts
    fail the base rules, and texts without letters are rejected. A null language forms its own group, and
    ``language=None`` groups by script only. Band limits are inclusive.
    """
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    metrics = checkpoint(
        compute_metrics(documents, language, tokenizer_folder).withColumn(
            "base_failed", expr(base_failed)
        )
    )
    metrics = metrics.withColumn("group", struct("script", "lang"))
    # An exact median keeps every distinct value in memory, so round to bound the cardinality.
    medians = struct(
        *(
            median(F.round(name, 2)).alias(name)
            for name in ("chars_per_token", "fallback_share", "token_entropy")
        )
    )
    base_passed = metrics.where("NOT base_failed")
    language_medians = base_passed.groupBy("group").agg(
        when(count("*") >= rules.min_group, medians).alias("of_language")
    )
    script_medians = base_passed.groupBy("script").agg(medians.alias("of_script"))

    def build_range_check(metric: str, band: tuple[float, float]) -> str:
        return f"WHEN {metric} NOT BETWEEN {band[0]} * usual.{metric} AND {band[1]} * usual.{metric} THEN '{metric}'"

    failed_rule_expr = f"""CASE
        WHEN n_words < {rules.min_words} THEN 'too_short'
        WHEN base_failed THEN 'repetitive'
        WHEN script = 'None' THEN 'no_letters'
        WHEN fallback_share > usual.fallback_share + {rules.max_extra_fallback} THEN 'fallback_share'
        {build_range_check("chars_per_token", rules.chars_per_token_band)}
        {build_range_check("token_entropy", rules.entropy_band)}
    END"""
    return (
        metrics.join(broadcast_if_small(language_medians), "group", "left")
        .join(broadcast_if_small(script_medians), "script", "left")
        .withColumn("usual", coalesce("of_language", "of_script"))
        .selectExpr(
            *metrics.columns[:-1], f"{failed_rule_expr} AS rule", "rule IS NULL AS kept"
        )
    )


def drop_low_quality(documents: DataFrame, **settings: object) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, preserving all columns."""
    return filter_by_document_keys(
        documents, evaluate_quality(documents, **settings).where("NOT kept"), "anti"
    )


def compute_metrics(
    documents: DataFrame,
    language: str | None = "lang",
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Compute per-document quality metrics in a single scan.

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, their code points and ``#*$%&|<>`` symbols.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated trigram.
    - ``script``: the most common script by word count.
    - ``fallback_share``: the fraction of word characters that need SentencePiece byte fallback.
    - ``n_tokens`` and ``chars_per_token``: measured with the byte-level BPE vocabulary.
    - ``token_entropy``: token collision entropy in bits, which unlike Shannon entropy does not grow with text length.

    Ratios with a zero denominator are 0.
    """
    bpe_ranks, sentencepiece_vocab = (
        tokenizers.broadcast_vocabulary(documents.sparkSession, name, tokenizer_folder)
        for name in (tokenizers.BYTE_PAIR_FILE, tokenizers.SENTENCE_PIECE_FILE)
    )

    def compute_batch_metrics(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = tokenizers.BytePairEncoder(bpe_ranks.value)
        needs_fallback = tokenizers.ByteFallbackDetector(sentencepiece_vocab.value)
        for batch in slice_batches(batches):
            texts = batch["text"]
            words = TokenizedTexts.of(texts)
            passthrough_columns = {
                name: batch[name] for name in ("doc_id", "text_hash", "lang")
            }
            metrics = _compute_word_metrics(texts, words) | _compute_character_metrics(
                words, needs_fallback
            )
            yield pa.record_batch(
                passthrough_columns | metrics | _compute_token_metrics(texts, encoder)
            )

    lang = (col(language) if language else lit(None)).cast("string").alias("lang")
    return ensure_min_partitions(
        select_id_and_text(documents, text_hash(), lang)
    ).mapInArrow(compute_batch_metrics, _METRICS_SCHEMA)


def _compute_word_metrics(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    symbol_counts, duplicate_line_counts = [], []
    for text in texts.cast(pa.binary()).to_pylist():
        symbol_counts.append(len(text) - len(text.translate(None, b"#*$%&|<>")))
        lines = [line for line in text.split(b"\n") if line.strip()]
        duplicate_line_counts.append(len(lines) - len(set(lines)))

    starts = words.window_starts(_REPEAT_NGRAM_SIZE)
    ngram_keys = hash_windows(words.hashes(), _REPEAT_NGRAM_SIZE)[
        starts
    ] + words.owners()[starts].astype(np.uint64)
    order = np.argsort(ngram_keys)
    is_run_start = run_start_mask(ngram_keys[order])
    repeated_indices = order[~(is_run_start & np.roll(is_run_start, -1))]
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.offsets
        ),
        "n_symbols": np.array(symbol_counts),
        "n_dup_lines": np.array(duplicate_line_counts),
        "n_repeat_words": segment_sums(
            words.covered(starts[repeated_indices], _REPEAT_NGRAM_SIZE), words.offsets
        ),
    }


def _compute_character_metrics(
    words: TokenizedTexts, needs_fallback: tokenizers.ByteFallbackDetector
) -> dict[str, np.ndarray]:
    """Compute the dominant script and byte-fallback share, processing each distinct character and word only once."""
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    code_points = np.frombuffer(
        "".join(words.vocabulary.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
        "<u4",
    )
    code_point_counts = np.bincount(code_points)
    script_lookup, fallback_lookup = np.zeros((2, len(code_point_counts)), np.uint8)
    for code_point in np.flatnonzero(code_point_counts):
        script_match = regex.match(_SCRIPT_PATTERN, chr(code_point))
        script_lookup[code_point] = (
            script_match.lastindex if script_match else len(_SCRIPT_NAMES)
        )
        fallback_lookup[code_point] = needs_fallback(chr(code_point))

    char_offsets = lengths_to_offsets(word_lengths)
    shape = len(words.counts), len(_SCRIPT_NAMES)
    # A mixed-script word takes the script listed first in SCRIPTS, so stray letters cannot change a text's group.
    word_scripts = (
        np.minimum.reduceat(script_lookup[code_points], char_offsets[:-1]) % shape[1]
    )[words.codes]
    script_counts = np.bincount(
        words.owners() * shape[1] + word_scripts, word_scripts > 0, shape[0] * shape[1]
    )
    fallback_counts = segment_sums(
        segment_sums(fallback_lookup[code_points], char_offsets)[words.codes],
        words.offsets,
    )
    return {
        "script": _SCRIPT_NAMES[script_counts.reshape(shape).argmax(axis=1)],
        "fallback_share": fallback_counts
        / np.maximum(segment_sums(word_lengths[words.codes], words.offsets), 1),
    }


def _compute_token_metrics(
    texts: pa.Array, encoder: tokenizers.BytePairEncoder
) -> dict[str, np.ndarray]:
    ids, offsets = encoder.encode(texts)
    counts = np.diff(offsets)
    collision_counts = np.zeros(len(texts))
    for row in np.flatnonzero(counts):
        frequencies = np.diff(
            np.flatnonzero(
                run_start_mask(np.sort(ids[offsets[row] : offsets[row + 1]]))
            ),
            append=counts[row],
        )
        collision_counts[row] = frequencies @ (frequencies - 1)
    return {
        "n_tokens": counts,
        "chars_per_token": pc.utf8_length(texts).to_numpy() / np.maximum(counts, 1),
        "token_entropy": np.log2(
            (counts * (counts - 1.0) + 1) / (collision_counts + 1)
        ),
    }
