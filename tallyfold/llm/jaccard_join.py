"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with the rarest shingles first.

1. Compute shingle document frequencies over the corpus and sort each set rarest first. Documents whose prefix
   contains only unique shingles cannot match and are pruned here. This eliminates most documents.
2. Deduplicate identical sets to one representative, regardless of the number of copies.
3. Group representatives into size-bounded blocks by their most frequent prefix shingle, salting large groups
   across several blocks. A join on prefix shingles finds the candidate blocks for each representative.
4. A *tile* holds the sets to compare for one pair of blocks, so every candidate pair belongs to one tile. Each tile
   joins the prefixes, applies the length, positional and suffix filters and verifies the remaining candidates. It
   returns link counts and a spanning forest instead of the pairs. The forests are merged into connected components.

Shingles are compared by a 57-bit hash.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from tallyfold.functions.arrays import to_list_array
from tallyfold.llm.components import find_connected_components
from tallyfold.llm.exchange import (
    CHUNK_BYTES,
    ChunkedDocuments,
    ShardedLookup,
    decode_responses,
)
from tallyfold.llm.prefix_join import PrefixIndex, prefix_lengths
from tallyfold.llm.tables import (
    BROADCAST_KEYS,
    select_id_and_text,
    filter_by_document_keys,
    scratch_tables,
    text_hash,
    with_group_aggregates,
)
from tallyfold.llm.words import (
    lengths_to_offsets,
    owners,
    pack,
    concat_ranges,
    run_start_mask,
    sort_hashes,
    unpack,
    hash_windows,
    hash_words,
)
from tallyfold.session import checkpoint

SHINGLES_PER_BLOCK = 2**18
# Fixed overhead added to each set's shingle count when sizing blocks, which bounds the number of sets in a tile.
_SET_WEIGHT = 128
# A token stores floor(log2(document frequency)) in the bits above the shingle hash, so rare shingles sort first.
_HASH_BITS = 57
_SETS_SCHEMA = "doc_id long, text_hash long, size long, digest binary, anchor long, prefix array<long>, tokens binary"


def link_similar_documents(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    chunk_bytes: int = CHUNK_BYTES,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    ASCII letters are lower-cased, and a text shorter than ``width`` words is one shingle. Returns one row per input
    row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component), ``n_links`` (the
    number of other rows linked directly, including exact duplicates), ``is_first`` (true for one row per component,
    which has that id) and ``text_hash``.

    Texts without words are never linked. Duplicate rows are linked like any other exact duplicates. Rows with a null
    id are linked as usual, but ``component_id`` is null only if every member's id is null. ``chunk_bytes`` and
    ``block_shingles`` bound the memory per task and do not affect the result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")
    chunks = ChunkedDocuments.of(
        select_id_and_text(documents, text_hash()), chunk_bytes
    )
    counts = chunks.apply(
        partial(_count_shingles, width=width, shard_count=chunks.count),
        _FREQUENCY_LOOKUP.schema,
    )
    sorted_sets = chunks.apply_with(
        _FREQUENCY_LOOKUP.replies(counts),
        partial(_build_sorted_token_sets, width=width, percent=percent),
        _SETS_SCHEMA,
    )
    with scratch_tables(documents.sparkSession, "jaccard-join") as materialize:
        token_sets = materialize(
            sorted_sets.withColumn("row_no", monotonically_increasing_id())
        )
        distinct_sets = materialize(_deduplicate_sets(token_sets, block_shingles))
        tile_members = _assign_sets_to_tiles(token_sets, distinct_sets, percent)
        join_tile = partial(_join_tile, percent=percent)
        forests = materialize(
            tile_members.groupBy("low_block", "high_block").applyInArrow(
                lambda tile: join_tile(tile), "node long, root long, links long"
            )
        )
        return checkpoint(_build_cluster_report(token_sets, distinct_sets, forests))


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate component, preserving all columns."""
    linked = link_similar_documents(documents, width, percent)
    canonical_keys, duplicate_keys = (
        linked.where(condition).select("doc_id", "text_hash")
        for condition in ("is_first", "NOT is_first")
    )
    # Rows with the same id and text share a join key, so the anti join drops them all and one must be added back.
    restored_rows = filter_by_document_keys(
        documents, canonical_keys.intersect(duplicate_keys), "semi"
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_document_keys(documents, duplicate_keys, "anti").union(
        restored_rows
    )


def with_duplicate_cluster(documents: DataFrame, column: str = "cluster") -> DataFrame:
    """Add an integer cluster id ``column`` shared by the exact and near duplicates in each component.

    Rows are keyed by a hash of their id and text, so null and duplicate ids neither split nor merge clusters.
    Linked rows are broadcast if few enough, which avoids shuffling the texts. Otherwise a shuffle join is used.
    """
    row_key = xxhash64("doc_id", text_hash())
    linked = link_similar_documents(
        documents.select(row_key.alias("doc_id"), "text")
    ).where("n_links > 0")
    linked = checkpoint(
        linked.selectExpr("doc_id AS _row_key", "component_id AS _component").distinct()
    )
    linked = broadcast(linked) if linked.count() <= BROADCAST_KEYS else linked
    joined = documents.join(linked, row_key == col("_row_key"), "left")
    return joined.withColumn(column, coalesce("_component", text_hash())).drop(
        "_row_key", "_component"
    )


class _Shingles(NamedTuple):
    """A chunk's distinct shingle ``hashes`` and distinct (``row``, ``shingle``) index pairs, sorted by hash."""

    hashes: np.ndarray
    row: np.ndarray
    shingle: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, width: int) -> _Shingles:
        word_hashes, lengths = hash_words(pc.ascii_lower(texts))
        # Zero-pad each text so that one shorter than the shingle width still yields a shingle.
        offsets = lengths_to_offsets(lengths + width - 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], lengths)] = word_hashes
        counts = np.minimum(np.maximum(lengths - width + 1, 1), lengths)
        unused_bits = 64 - _HASH_BITS
        hashes = hash_windows(padded, width)[concat_ranges(offsets[:-1], counts)]
        hashes, order = sort_hashes(hashes & ~np.uint64(2**unused_bits - 1))
        is_run_start = run_start_mask(hashes)
        rows = owners(counts)[order]
        is_distinct = is_run_start | run_start_mask(rows)
        return cls(
            hashes[is_run_start] >> unused_bits,
            rows[is_distinct],
            is_run_start[is_distinct].cumsum() - 1,
        )


def _log_document_frequency(addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return floor(log2(document frequency)) for each shingle; 0 guarantees that it occurs in only one document.

    Counts are summed when addresses collide. This can only overestimate, and every chunk gets the same value.
    """
    keys = addresses.astype(np.uint64) << 32
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    is_run_start = run_start_mask(keys >> 32)
    totals = counts.astype(np.int64)
    # Most addresses occur once and need no aggregation.
    repeated = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    indices = keys[repeated].astype(np.uint32)
    group_ids = is_run_start[repeated].cumsum()
    totals[indices] = np.bincount(group_ids, counts[indices])[group_ids]
    log_frequencies = np.zeros(len(keys), np.uint8)
    shared = np.flatnonzero(totals > 1)
    log_frequencies[shared] = np.log2(totals[shared])
    return log_frequencies


_FREQUENCY_LOOKUP = ShardedLookup(
    {"address": np.uint32, "count": np.uint32}, _log_document_frequency
)


def _count_shingles(chunk: pa.Table, width: int, shard_count: int) -> pa.Table:
    hashes, _, shingles = _Shingles.of(chunk["text"], width)
    shard_keys = hashes << 64 - _HASH_BITS
    return _FREQUENCY_LOOKUP.letters(
        chunk, shard_keys, shard_count, address=hashes, count=np.bincount(shingles)
    )


def _build_sorted_token_sets(
    chunk: pa.Table, replies: pa.Table, width: int, percent: int
) -> pa.Table:
    """Return each row's set size and, for candidate rows, its shared tokens sorted rarest first."""
    hashes, rows, shingles = _Shingles.of(chunk["text"], width)
    log_frequencies = decode_responses(replies).astype(np.int64)
    is_shared = log_frequencies[shingles] > 0
    sizes, shared_counts = (
        np.bincount(row_indices, minlength=len(chunk))
        for row_indices in (rows, rows[is_shared])
    )
    prefix_sizes = prefix_lengths(sizes, shared_counts, percent)
    is_candidate = (prefix_sizes > 0)[rows]
    pairs = np.sort(rows[is_candidate].astype(np.int64) << 32 | shingles[is_candidate])
    rows, shingles = pairs >> 32, pairs & 2**32 - 1
    shared = shingles[log_frequencies[shingles] > 0]
    tokens = log_frequencies[shared] << _HASH_BITS | hashes.view(np.int64)[shared]
    offsets = lengths_to_offsets(np.where(prefix_sizes > 0, shared_counts, 0))

    digests = [None] * len(chunk)
    anchors = np.zeros(len(chunk), np.int64)
    for row, (start, end) in enumerate(pairwise(offsets)):
        if start < end:
            row_tokens = tokens[start:end]
            row_tokens.sort()
            anchors[row] = row_tokens[
                row_tokens.searchsorted(
                    row_tokens[prefix_sizes[row] - 1] >> _HASH_BITS << _HASH_BITS
                )
            ]
            digests[row] = xxhash.xxh3_128_digest(
                hashes[shingles[slice(*rows.searchsorted([row, row + 1]))]]
            )
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "anchor": anchors,
            "prefix": to_list_array(
                tokens[concat_ranges(offsets[:-1], prefix_sizes)], prefix_sizes
            ),
            "tokens": pack(tokens, offsets),
        }
    )


def _deduplicate_sets(token_sets: DataFrame, block_shingles: int) -> DataFrame:
    """Return one row per distinct candidate set, with its representative ``node``, first document and block."""
    distinct_sets = (
        token_sets.where("digest IS NOT NULL")
        .groupBy("digest", "anchor", "size")
        .agg(
            count("*").alias("copies"),
            expr(
                "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash, row_no)) AS first"
            ),
        )
    )
    salt_count = ceil(F.sum(col("size") + _SET_WEIGHT) / block_shingles).alias("salts")
    return with_group_aggregates(distinct_sets, "anchor", salt_count).selectExpr(
        "digest",
        "copies",
        "first",
        "first.row_no AS node",
        "xxhash64(anchor, pmod(xxhash64(digest), salts)) AS block",
    )


def _assign_sets_to_tiles(
    token_sets: DataFrame, distinct_sets: DataFrame, percent: int
) -> DataFrame:
    """Replicate each representative and its tokens once for every block that may contain a match.

    Prefix shingles are joined to one summary row per shingle and block, so frequent shingles do not explode into
    document pairs. The length and positional filters are applied early, using each block's best-case bounds.
    """
    nodes = token_sets.withColumnRenamed("row_no", "node")
    postings = nodes.join(distinct_sets.select("node", "block"), "node").selectExpr(
        "node",
        "block",
        "size",
        f"({percent} * size + 99) div 100 AS least_partner",
        "posexplode(reverse(prefix)) AS (slack, token)",
    )
    posting_stats = postings.groupBy("token", col("block").alias("host")).agg(
        count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        expr("max(least_partner + slack) AS most_left"),
    )
    candidate_blocks = (
        postings.join(checkpoint(posting_stats), "token")
        .where("host != block OR members > 1")
        .where(f"largest >= least_partner AND 100 * size >= {percent} * smallest")
        .where(
            f"{100 + percent} * least(least_partner + slack, most_left)"
            f" >= {percent} * (size + greatest(smallest, least_partner))"
        )
        .select("node", "block", "host")
        .distinct()
    )
    tile_members = candidate_blocks.join(
        nodes.select("node", "size", "tokens"), "node"
    ).join(distinct_sets.select("node", "copies"), "node")
    return tile_members.selectExpr(
        "least(block, host) AS low_block",
        "greatest(block, host) AS high_block",
        "block",
        "node",
        "copies",
        "size",
        "tokens",
    )


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each matched set's component ``root`` and linked document count (``links``) within one tile."""
    tile = tile.sort_by("block")
    blocks, nodes, copies = (
        tile[name].to_numpy() for name in ("block", "node", "copies")
    )
    index = PrefixIndex(
        *unpack(tile["tokens"], np.int64), tile["size"].to_numpy(), percent
    )
    is_self_join = tile["low_block"][0] == tile["high_block"][0]
    low_count = int(blocks.searchsorted(tile["high_block"][0].as_py()))
    roots = nodes.copy()
    link_counts = np.zeros(len(tile), np.int64)
    for probe in range(max(low_count, 1), len(tile)):
        matches = index.partners(probe, probe if is_self_join else low_count)
        if len(matches):
            link_counts[probe] += copies[matches].sum()
            link_counts[matches] += copies[probe]
            roots_to_merge = np.unique(np.append(roots[matches], roots[probe]))
            roots[np.isin(roots, roots_to_merge[1:], kind="sort")] = roots_to_merge[0]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _build_cluster_report(
    token_sets: DataFrame, distinct_sets: DataFrame, forests: DataFrame
) -> DataFrame:
    link_counts = forests.groupBy("node").agg(F.sum("links").alias("links"))
    set_components = (
        distinct_sets.join(
            find_connected_components(forests.select("node", "root")), "node", "left"
        )
        .join(link_counts, "node", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(root, node) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    labelled_sets = with_group_aggregates(
        checkpoint(set_components), "root", F.min("first").alias("leader")
    )
    clustered = token_sets.join(labelled_sets, "digest").selectExpr(
        "doc_id",
        "size",
        "leader.doc_id",
        "n_links",
        "row_no = leader.row_no",
        "text_hash",
    )
    singletons = token_sets.where("digest IS NULL").selectExpr(
        "doc_id", "size", "doc_id", "0L", "true", "text_hash"
    )
    output_columns = (
        "doc_id",
        "n_shingles",
        "component_id",
        "n_links",
        "is_first",
        "text_hash",
    )
    return clustered.toDF(*output_columns).union(singletons.toDF(*output_columns))
