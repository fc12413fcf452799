"""Benchmark contamination detection using only built-in Spark functions.

Each document is split into sliding windows of roughly a benchmark item's length, which are fingerprinted with SimHash.
A multi-index over fingerprint blocks returns every item window within a Hamming radius. Edits can push all of these
wide windows outside the radius, so narrow windows at every offset also look up individual shingles, some of which any
similar passage must contain. Each hit gives a candidate start position for the item, and the passage there is verified
by computing the exact weighted containment of the item's shingles.

Documents are scanned in place; only candidate passages are shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, count, expr, struct

from tallyfold.functions.sql import array_of, evaluate_once, literal
from tallyfold.llm import simhash
from tallyfold.llm.tables import (
    select_id_and_text,
    filter_by_document_keys,
    ensure_parallelism,
    text_hash,
    sanitise_text,
    with_group_aggregates,
)
from tallyfold.session import checkpoint

MAX_INDEX_ROWS = 4_000_000
# Window widths in words. Items are bucketed by length to limit the number of widths computed per document.
_WINDOW_WIDTHS = (1, 3, 5, 7, 9, 11, 15, 19, 23, 27, 31, 39, 47, 55, simhash.MAX_WIDTH)
_STRIDE_EXPR = "int(greatest((width + 1) div 4, 1))"
_MATCH_COLUMNS = [
    "doc_id",
    "text_hash",
    "word_start",
    "word_end",
    "item_id",
    "similarity",
    "in_place",
]
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_WORDS_EXPR = f"array_remove(split(upper(text), {literal(_NON_WORD_PATTERN)}), '')"
_SHINGLES_EXPR = "transform(sequence(1, greatest(size(words) - span + 1, 1)), i -> array_join(slice(words, i, span), ' '))"


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_width: int = 5,
    radius: int = 7,
    index_rows: int = MAX_INDEX_ROWS,
) -> DataFrame:
    """Return one row for each pair of a document and a ``benchmark`` item (``item_id``, ``text``) found in it.

    The output has ``doc_id``, ``text_hash``, ``item_id``, ``similarity`` and the ``word_start`` and ``word_end`` of the
    best matching passage, with ties broken by earliest position. Words are case-insensitive runs of letters and digits.
    Similarity is the weight of the item's shingles found in the passage divided by their total weight. A shingle shared
    by n items has weight 1 / (1 + ln n), which down-weights common instructions. A passage is padded by one item length
    on each side, so it covers a copy with as many inserted words as the item has.

    A copy that meets ``threshold`` is found at any offset, even if no wide window is within ``radius`` bits. Items are
    broadcast in batches of about ``index_rows`` index rows, and each batch requires one scan of the documents. Each
    batch's matches are checkpointed before the next is broadcast, so memory use does not grow with the benchmark.

    Items with no words never match, and items shorter than a shingle must appear in full. Duplicate documents or items
    produce a single row, and null ids are preserved.
    """
    items = checkpoint(
        _with_anchors(
            _with_shingle_weights(
                checkpoint(_prepare_benchmark_items(benchmark)), shingle_width
            ),
            threshold,
        )
    )
    key_count_expr = f"sum((size(words) - width + 1L) * {simhash.keys_per_fingerprint(radius)} + size(anchors)) AS key_count"
    width_stats = items.groupBy("width", "narrow").agg(expr(key_count_expr)).collect()
    batch_count = max(
        math.ceil(sum(row.key_count for row in width_stats) / index_rows), 1
    )
    widths = {width for row in width_stats for width in (row.width, row.narrow)}
    probes = simhash.explode_probe_keys(
        _build_document_windows(documents, sorted(widths))
    )

    def search_batch(batch_id: int) -> DataFrame:
        batch_items = items.where(f"pmod(item, {batch_count}) = {batch_id}")
        scored_passages = _with_similarity(
            _find_candidate_passages(probes, batch_items, radius), batch_items
        )
        return scored_passages.where(col("similarity") >= threshold).select(
            _MATCH_COLUMNS
        )

    checkpointed_matches = [
        checkpoint(search_batch(batch_id)) for batch_id in range(1, batch_count)
    ]
    return (
        reduce(DataFrame.union, checkpointed_matches, search_batch(0))
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(
            expr(
                "min(struct(-similarity, -in_place, word_start, word_end, similarity)) AS best"
            )
        )
        .select(
            "doc_id",
            "text_hash",
            "item_id",
            "best.similarity",
            "best.word_start",
            "best.word_end",
        )
    )


def build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` and the maximum ``similarity`` for each input row."""
    match_stats = (
        find_benchmark_items(documents, benchmark, **match_options)
        .groupBy(struct("doc_id", "text_hash").alias("row"))
        .agg(count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    document_keys = select_id_and_text(documents).select(
        struct("doc_id", text_hash()).alias("row")
    )
    return document_keys.join(match_stats, "row", "left").selectExpr(
        "row.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(similarity, 0) AS similarity",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return filter_by_document_keys(
        documents, find_benchmark_items(documents, benchmark, **match_options), "anti"
    )


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Tokenise and deduplicate benchmark items, and assign each a window ``width``.

    The width is the largest for which a copy of the item at any offset contains a complete document window.
    """
    texts = benchmark.select("item_id", sanitise_text().alias("text"))
    items = (
        texts.selectExpr("item_id", evaluate_once(_WORDS_EXPR, "words"))
        .where("size(words) > 0")
        .distinct()
    )
    valid_widths_expr = f"filter({array_of(map(str, _WINDOW_WIDTHS))}, width -> width + {_STRIDE_EXPR} - 1 <= size(words))"
    return items.selectExpr(
        "*",
        "xxhash64(item_id, words) AS item",
        f"array_max({valid_widths_expr}) AS width",
    )


def _with_shingle_weights(items: DataFrame, shingle_width: int) -> DataFrame:
    """Add ``weighed``: the item's distinct shingles of ``span`` words, grouped by weight.

    Weights are integers, so a complete match scores exactly 1.
    """
    items = items.withColumn("span", expr(f"least(size(words), {shingle_width})"))
    item_shingles = items.selectExpr(
        "item", f"explode(array_distinct({_SHINGLES_EXPR})) AS shingle"
    )
    weighted_shingles = with_group_aggregates(
        item_shingles, "shingle", expr("bigint(1e6 / (1 + ln(count(*)))) AS weight")
    )
    weight_groups = weighted_shingles.groupBy("item", "weight").agg(
        collect_list("shingle").alias("shingles")
    )
    return items.join(
        weight_groups.groupBy("item").agg(
            expr("collect_list(struct(weight, shingles)) AS weighed")
        ),
        "item",
    )


def _with_anchors(items: DataFrame, threshold: float) -> DataFrame:
    """Add ``anchors``: start offsets of shingles, at least one of which occurs in any passage meeting ``threshold``.

    The lowest-weight groups are excluded as long as their combined share of the weight is below the threshold, so a
    shared instruction does not make every item a candidate. Also adds ``narrow``, the largest window width that fits
    in a shingle and has a stride of 1.
    """
    cumulative_weight_expr = _total_weight_expr(
        "list.shingles", "filter(weighed, other -> other.weight <= own.weight)"
    )
    anchor_shingles_expr = f"flatten(filter(weighed, own -> {cumulative_weight_expr} / {_total_weight_expr('list.shingles')} >= {threshold}D).shingles)"
    starts_expr = f"transform({_SHINGLES_EXPR}, (shingle, start) -> if(array_contains(needed, shingle), start, NULL))"
    valid_widths_expr = f"filter({array_of(map(str, _WINDOW_WIDTHS))}, width -> width <= span AND {_STRIDE_EXPR} = 1)"
    return items.selectExpr(
        "*", evaluate_once(anchor_shingles_expr, "needed")
    ).selectExpr(
        *items.columns,
        f"array_compact({starts_expr}) AS anchors",
        f"array_max({valid_widths_expr}) AS narrow",
    )


def _with_word_hashes(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", evaluate_once("transform(words, word -> xxhash64(word))", "hashes")
    )


def _build_item_windows(items: DataFrame) -> DataFrame:
    """Fingerprint item windows at every offset, so that document windows can use a stride of several words."""
    starts_expr = "explode(sequence(0, size(words) - width)) AS start"
    windows = _with_word_hashes(items).selectExpr(
        "item", "size(words) AS length", "hashes", "width", starts_expr
    )
    return simhash.with_fingerprint(windows)


def _build_anchor_windows(items: DataFrame) -> DataFrame:
    """Fingerprint the narrow window at each anchor and include the anchor's words as ``shingle``."""
    anchors = _with_word_hashes(items).selectExpr("*", "explode(anchors) AS start")
    shingle_expr = "slice(words, start + 1, span) AS shingle"
    windows = anchors.selectExpr(
        "item",
        "size(words) AS length",
        "hashes",
        "narrow AS width",
        "start",
        shingle_expr,
    )
    return simhash.with_fingerprint(windows)


def _build_document_windows(documents: DataFrame, widths: list[int]) -> DataFrame:
    texts = ensure_parallelism(select_id_and_text(documents, text_hash()))
    tokenised = _with_word_hashes(
        texts.selectExpr("doc_id", "text_hash", evaluate_once(_WORDS_EXPR, "words"))
    )
    with_widths = tokenised.selectExpr(
        "*", f"explode({array_of(map(str, widths), 'int')}) AS width"
    )
    starts_expr = f"explode(sequence(0, size(hashes) - width, {_STRIDE_EXPR})) AS start"
    return simhash.with_fingerprint(
        with_widths.where("size(hashes) >= width").selectExpr("*", starts_expr)
    )


def _find_candidate_passages(
    probes: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Return the words at each candidate position, padded by the item's length on both sides to allow for insertions.

    ``in_place`` counts the anchors that match at that position. Anchors are also compared word for word, because one
    repeated word can determine the entire fingerprint of a narrow window.
    """
    join_key_expr = f"block_key * {simhash.MAX_WIDTH + 1} + width AS sized_key"
    wide_index = simhash.explode_index_keys(_build_item_windows(items), radius)
    narrow_index = simhash.explode_index_keys(_build_anchor_windows(items), 0)
    index = wide_index.unionByName(narrow_index, allowMissingColumns=True).selectExpr(
        join_key_expr,
        "item",
        "length",
        "start AS offset",
        "fingerprint AS item_fingerprint",
        "shingle",
    )
    passage_start_expr = "greatest(start - offset - length, 0)"
    return (
        probes.selectExpr("*", join_key_expr)
        .join(broadcast(index), "sized_key")
        .where(f"bit_count(fingerprint ^ item_fingerprint) <= {radius}")
        .where("shingle IS NULL OR shingle = slice(words, start + 1, size(shingle))")
        .selectExpr(
            "doc_id",
            "text_hash",
            "item",
            "greatest(start - offset, 0) AS word_start",
            "least(start - offset + length, size(words)) AS word_end",
            f"slice(words, {passage_start_expr} + 1, start - offset + 2 * length - {passage_start_expr}) AS words",
            "shingle",
        )
        .groupBy("doc_id", "text_hash", "item", "word_start", "word_end", "words")
        .agg(count("shingle").alias("in_place"))
    )


def _total_weight_expr(shingles_expr: str, groups_expr: str = "weighed") -> str:
    return f"aggregate({groups_expr}, 0L, (total, list) -> total + list.weight * size({shingles_expr}))"


def _with_similarity(passages: DataFrame, items: DataFrame) -> DataFrame:
    similarity_expr = f"{_total_weight_expr('array_intersect(list.shingles, found)')} / {_total_weight_expr('list.shingles')}"
    return (
        passages.join(
            broadcast(items.select("item", "item_id", "span", "weighed")), "item"
        )
        .selectExpr("*", evaluate_once(_SHINGLES_EXPR, "found"))
        .selectExpr("*", evaluate_once(similarity_expr, "similarity"))
    )
