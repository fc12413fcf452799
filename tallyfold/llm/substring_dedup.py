"""Exact substring deduplication across documents, with a count-min sketch prefilter.

1. Each chunk of documents builds a sparse sketch of its word windows. The global sketch grows with the corpus, so it
   is sharded: a chunk sends only the addresses it touched, and each shard merges them into count-min counters.
2. The counters never underestimate, so the prefilter has no false negatives. Only the candidate duplicates are
   grouped exactly, by a 128-bit fingerprint, to find the first document that contains them.
3. Each chunk removes the windows that also occur in an earlier document.
"""

from __future__ import annotations

import re
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyfold.llm.exchange import (
    CHUNK_BYTES,
    ChunkedDocuments,
    ShardedLookup,
    decode_responses,
)
from tallyfold.llm.tables import select_id_and_text
from tallyfold.llm.words import (
    TokenizedTexts,
    run_start_mask,
    segment_sums,
    hash_windows,
)

# One odd multiplier per sketch row. With three counters per entry in each row, 2% of unique windows are false positives.
_SKETCH_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
_COUNTERS_PER_ENTRY = 3
_WORD_AND_SPACE_PATTERN = re.compile(r"\S+\s*", re.ASCII)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


def remove_repeated_windows(
    documents: DataFrame, width: int = 13, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every window of ``width`` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (ranges of word positions, end
    exclusive) and the remaining ``text``, in which each retained word keeps its trailing whitespace. Duplicates are
    detected on the original text, using exact word matches.

    Repeats within a document are kept, and rows that share an id are not deduplicated against each other. Rows with a
    null id have no ordering, so they pass through unchanged and do not affect other rows, as do texts shorter than a
    window. ``chunk_bytes`` limits the text held in a task's memory and does not affect the result.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    chunks = ChunkedDocuments.of(select_id_and_text(documents), chunk_bytes)
    sketch_requests = chunks.apply(
        partial(_build_sketch_requests, width=width, shard_count=chunks.count),
        _SKETCH_LOOKUP.schema,
    )
    estimates = _SKETCH_LOOKUP.replies(sketch_requests)
    exact_requests = chunks.apply_with(
        estimates,
        partial(_build_exact_requests, width=width, shard_count=chunks.count),
        _EXACT_LOOKUP.schema,
    )
    exact_responses = _EXACT_LOOKUP.replies(exact_requests)
    responses = estimates.withColumn("exact", lit(False)).union(
        exact_responses.withColumn("exact", lit(True))
    )
    return chunks.apply_with(
        responses, partial(_remove_duplicate_spans, width=width), _RESULT_SCHEMA
    )


def count_min_estimates(addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Merge sparse sketches into count-min counters and return an upper bound on each address's total count."""
    width = np.uint64(_COUNTERS_PER_ENTRY * len(addresses))
    addresses = addresses.astype(np.uint64)
    counts = counts.astype(np.uint32)
    estimates = np.full(len(addresses), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in _SKETCH_HASH_MULTIPLIERS:
        buckets = ((addresses * np.uint64(multiplier) >> 32) * width >> 32).view(
            np.int64
        )
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


class _FingerprintGroups(NamedTuple):
    """Occurrences sorted by fingerprint: their original indices, their group ids, and each group's start offset."""

    order: np.ndarray
    group: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> _FingerprintGroups:
        order = np.argsort(high)
        is_group_start = run_start_mask(high[order])
        if (run_start_mask(low[order]) & ~is_group_start).any():
            order = np.lexsort((low, high))
            is_group_start |= run_start_mask(low[order])
        return cls(
            order,
            is_group_start.cumsum(dtype=np.int32) - 1,
            np.flatnonzero(is_group_start),
        )


def _has_earlier_occurrence(
    high: np.ndarray, low: np.ndarray, first_id: np.ndarray
) -> np.ndarray:
    """Return a mask of the entries whose window also occurs in another chunk, in a document with a smaller id."""
    groups = _FingerprintGroups.of(high, low)
    doc_ids = first_id[groups.order]
    has_earlier = np.empty(len(high), bool)
    has_earlier[groups.order] = (
        doc_ids > np.minimum.reduceat(doc_ids, groups.heads)[groups.group]
    )
    return has_earlier


_SKETCH_LOOKUP = ShardedLookup(
    {"address": np.uint32, "count": np.uint8},
    lambda *columns: count_min_estimates(*columns) > 1,
)
_EXACT_LOOKUP = ShardedLookup(
    {"high": np.uint64, "low": np.uint64, "first_id": np.int64}, _has_earlier_occurrence
)


class _Windows(NamedTuple):
    """A chunk's word windows. The first three arrays describe distinct windows; the last three describe occurrences."""

    high: np.ndarray
    low: np.ndarray
    first_id: np.ndarray
    start: np.ndarray
    window: np.ndarray
    is_later: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, ids: pa.ChunkedArray, width: int) -> _Windows:
        text_indices, starts = words.owners(), words.window_starts(width)
        starts = starts[ids.is_valid().to_numpy()[text_indices[starts]]]
        high, low = (hash_windows(words.hashes(seed), width)[starts] for seed in (0, 1))
        order, window_ids, group_starts = _FingerprintGroups.of(high, low)
        starts, distinct_indices = starts[order], order[group_starts]
        doc_ids = ids.fill_null(0).to_numpy()[text_indices[starts]]
        first_ids = np.minimum.reduceat(doc_ids, group_starts)
        return cls(
            high[distinct_indices],
            low[distinct_indices],
            first_ids,
            starts,
            window_ids,
            doc_ids > first_ids[window_ids],
        )


def _build_sketch_requests(chunk: pa.Table, width: int, shard_count: int) -> pa.Table:
    """Build sketch requests with each window's document count, capped at two since the prefilter only tests for repeats."""
    windows = _Windows.of(TokenizedTexts.of(chunk["text"]), chunk["doc_id"], width)
    counts = np.ones(len(windows.high), np.uint8)
    counts[windows.window[windows.is_later]] = 2
    return _SKETCH_LOOKUP.letters(
        chunk, windows.high, shard_count, address=windows.low, count=counts
    )


def _build_exact_requests(
    chunk: pa.Table, estimates: pa.Table, width: int, shard_count: int
) -> pa.Table:
    windows = _Windows.of(TokenizedTexts.of(chunk["text"]), chunk["doc_id"], width)
    high, low, first_id = (
        field[decode_responses(estimates) > 0] for field in windows[:3]
    )
    return _EXACT_LOOKUP.letters(
        chunk, high, shard_count, high=high, low=low, first_id=first_id
    )


def _remove_duplicate_spans(chunk: pa.Table, replies: pa.Table, width: int) -> pa.Table:
    words = TokenizedTexts.of(chunk["text"])
    windows = _Windows.of(words, chunk["doc_id"], width)
    is_candidate = decode_responses(replies.filter(pc.invert(replies["exact"]))) > 0
    is_cross_chunk_duplicate = np.zeros(len(is_candidate), bool)
    is_cross_chunk_duplicate[is_candidate] = decode_responses(
        replies.filter(replies["exact"])
    )
    removed_mask = words.covered(
        windows.start[windows.is_later | is_cross_chunk_duplicate[windows.window]],
        width,
    )
    removed_counts = segment_sums(removed_mask, words.offsets)

    texts = chunk["text"].to_pylist()
    spans = [[] for _ in removed_counts]
    for row in np.flatnonzero(removed_counts):
        row_mask = removed_mask[words.offsets[row] : words.offsets[row + 1]]
        boundaries = np.flatnonzero(
            np.diff(row_mask, prepend=False, append=False)
        ).tolist()
        spans[row] = list(zip(boundaries[::2], boundaries[1::2]))
        texts[row] = "".join(
            compress(_WORD_AND_SPACE_PATTERN.findall(texts[row]), (~row_mask).tolist())
        )
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_removed": removed_counts,
            "removed": pa.array(spans, _SPANS_TYPE),
            "text": pa.array(texts, pa.string()),
        }
    )
