"""Best-fit bin packing of documents into training sequences, with per-bin source and duplicate-cluster limits.

Chunks are hash-partitioned into shards of bounded size, which spreads a skewed source or cluster evenly, and each
shard is packed independently. Open bins are sorted by remaining capacity and carry two bitmaps: the sources that have
reached their limit, and the duplicate clusters already present. Each chunk goes to the tightest bin that has enough
capacity and no bitmap conflict.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyfold.functions.arrays import to_list_array
from tallyfold.llm import tokenizers
from tallyfold.llm.tables import select_id_and_text, text_hash
from tallyfold.llm.words import to_contiguous, slice_batches
from tallyfold.session import checkpoint, ensure_min_partitions

PIECES_PER_SHARD = 4_096
_PIECE_SCHEMA = "doc_id long, text_hash long, source string, cluster long, token_start long, n_tokens long"


def pack_documents(
    documents: DataFrame,
    capacity: int = 2_048,
    source: str | None = "source",
    cluster: str | None = None,
    per_source: int = 1,
    shard_pieces: int = PIECES_PER_SHARD,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Pack all document tokens into bins of ``capacity`` tokens.

    Each document is encoded as byte-level BPE tokens plus an EOS token. Only documents longer than ``capacity`` are
    split, into full-size chunks and a remainder. A bin holds at most ``per_source`` chunks per value of the ``source``
    column and one chunk per duplicate cluster, so an overrepresented source leaves bins underfilled. ``cluster`` names
    an integer column such as a component id; by default, identical texts form a cluster.

    Returns one row per chunk: ``doc_id``, ``text_hash``, ``source``, ``cluster``, its ``token_start`` in the document,
    ``n_tokens``, ``bin_id`` and ``bin_offset``. A null or empty text yields only the EOS token. Null sources and
    clusters never conflict. Duplicate rows are all packed. Ties between bins are broken by creation order, so the
    result does not depend on partitioning.
    """
    if capacity < 1 or per_source < 1:
        raise ValueError("capacity and per_source must be at least 1")
    bpe_ranks = tokenizers.broadcast_vocabulary(
        documents.sparkSession, tokenizers.BYTE_PAIR_FILE, tokenizer_folder
    )

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizers.BytePairEncoder(bpe_ranks.value)
        for batch in slice_batches(batches):
            yield batch.drop_columns("text").append_column(
                "length", pa.array(encoder.count(batch["text"]) + 1)
            )

    texts = select_id_and_text(
        documents,
        text_hash(),
        (col(source) if source else lit(None)).cast("string").alias("source"),
        (col(cluster) if cluster else text_hash()).cast("bigint").alias("cluster"),
    )
    lengths = checkpoint(
        ensure_min_partitions(texts).mapInArrow(
            count_tokens, texts.drop("text").schema.toDDL() + ", length long"
        )
    )
    chunks = lengths.selectExpr(
        "*", f"explode(sequence(0L, length - 1, {capacity})) AS token_start"
    ).selectExpr(
        "* EXCEPT (length)", f"least(length - token_start, {capacity}) AS n_tokens"
    )
    shard_count = max(math.ceil(chunks.count() / shard_pieces), 1)
    shard_id = pmod(xxhash64("doc_id", "text_hash", "token_start"), lit(shard_count))
    return (
        chunks.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, capacity, per_source),
            f"{_PIECE_SCHEMA}, bin_id long, bin_offset long",
        )
    )


def build_packed_sequences(
    documents: DataFrame, placements: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Build one training row per :func:`pack_documents` bin: ``bin_id``, ``token_ids`` and chunk ``offsets``."""
    bpe_ranks = tokenizers.broadcast_vocabulary(
        documents.sparkSession, tokenizers.BYTE_PAIR_FILE, tokenizer_folder
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizers.BytePairEncoder(bpe_ranks.value)
        for batch in slice_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], encoder.free_id).astype(np.int32)
            yield pa.record_batch(
                {
                    "places": batch["places"],
                    "ids": to_list_array(ids_with_eos, np.diff(offsets) + 1),
                }
            )

    doc_placements = placements.groupBy(struct("doc_id", "text_hash").alias("row")).agg(
        collect_list(struct("bin_id", "bin_offset", "token_start", "n_tokens")).alias(
            "places"
        )
    )
    texts = (
        select_id_and_text(documents)
        .select(struct("doc_id", text_hash()).alias("row"), "text")
        .dropDuplicates(["row"])
    )
    encoded = texts.join(doc_placements, "row").mapInArrow(
        encode, doc_placements.drop("row").schema.toDDL() + ", ids array<int>"
    )
    chunk = expr(
        "struct(bin_offset, slice(ids, int(token_start) + 1, int(n_tokens)) AS ids)"
    )
    return (
        encoded.selectExpr("ids", "inline(places)")
        .groupBy("bin_id")
        .agg(sort_array(collect_list(chunk)).alias("pieces"))
        .selectExpr(
            "bin_id", "flatten(pieces.ids) AS token_ids", "pieces.bin_offset AS offsets"
        )
    )


def pack_best_fit(
    lengths: Sequence[int],
    sources: Sequence[int],
    clusters: Sequence[int],
    capacity: int,
    per_source: int = 1,
) -> list[tuple[int, int]]:
    """Assign each chunk a bin and offset, in input order. Sources and clusters are bit indices, or -1 for none."""
    open_bins: list[tuple[int, int, int, int]] = []
    source_counts = Counter()
    placements = []
    bin_count = 0
    for length, source, cluster in zip(lengths, sources, clusters):
        source_bit, cluster_bit = (
            1 << bit_index if bit_index >= 0 else 0 for bit_index in (source, cluster)
        )
        for index in range(bisect_left(open_bins, (length,)), len(open_bins)):
            remaining, bin_id, full_source_mask, cluster_mask = open_bins[index]
            if not (full_source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[index]
                break
        else:
            remaining = capacity
            bin_id = bin_count
            full_source_mask = 0
            cluster_mask = 0
            bin_count += 1
        placements.append((bin_id, capacity - remaining))
        source_counts[bin_id, source] += 1
        if source_counts[bin_id, source] == per_source:
            full_source_mask |= source_bit
        if remaining > length:
            insort(
                open_bins,
                (
                    remaining - length,
                    bin_id,
                    full_source_mask,
                    cluster_mask | cluster_bit,
                ),
            )
    return placements


def _pack_shard(shard: pa.Table, capacity: int, per_source: int) -> pa.Table:
    """Pack one shard with best-fit decreasing, starting with the source or cluster that needs the most bins.

    If packed last, that group's short chunks would conflict with every open bin and create nearly empty ones.
    """
    tie_breakers = [
        (name, "ascending")
        for name in ("doc_id", "text_hash", "token_start", "source", "cluster")
    ]
    shard = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
    sources = _assign_bit_indices(shard["source"])
    clusters = _assign_bit_indices(shard["cluster"])
    is_priority = (
        sources == 0
        if (sources == 0).sum() >= per_source * (clusters == 0).sum()
        else clusters == 0
    )
    order = np.argsort(~is_priority, kind="stable")
    lengths = shard["n_tokens"].to_numpy()
    placements = pack_best_fit(
        *(values[order].tolist() for values in (lengths, sources, clusters)),
        capacity,
        per_source,
    )
    bin_ids, offsets = np.array(placements).T
    packed = shard.take(order).append_column(
        "bin_id", pa.array(shard["shard"][0].as_py() << 32 | bin_ids)
    )
    return packed.append_column("bin_offset", pa.array(offsets)).drop_columns("shard")


def _assign_bit_indices(values: pa.ChunkedArray) -> np.ndarray:
    """Index repeated values by descending frequency. Unique values and nulls cannot conflict and get -1."""
    encoded = to_contiguous(values).dictionary_encode()
    codes = encoded.indices.fill_null(len(encoded.dictionary)).to_numpy()
    counts = np.bincount(codes, minlength=len(encoded.dictionary) + 1)
    counts[-1] = 0
    return np.where(counts > 1, np.argsort(-counts, kind="stable").argsort(), -1)[codes]
