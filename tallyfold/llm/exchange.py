"""Corpus-wide lookups on hashed word windows that shuffle only a few bytes per window.

Documents are hash-partitioned into *chunks* of bounded size, and window hashes are range-partitioned into enough
*shards* to bound the shard size too. Each chunk aggregates its windows into one entry per distinct hash and sends each
shard its entries as a single request row of packed arrays. The shard responds with one byte per entry. A chunk can
recompute its entries in the same order, so neither ids nor positions need to be shuffled.

This limits skew: even a window that makes up a third of the corpus costs only one entry per chunk. Duplicate texts are
distributed by id; only rows with the same id and text are guaranteed to share a chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tallyfold.llm.words import pack, run_start_mask, unpack
from tallyfold.session import task_slots

CHUNK_BYTES = 6 * 2**20
# Estimated per-row overhead in a task, excluding the text itself.
_ROW_OVERHEAD_BYTES = 64


class ChunkedDocuments(NamedTuple):
    """Documents partitioned by a ``chunk`` column. All passes within a query reuse the same shuffle."""

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls, documents: DataFrame, chunk_bytes: int = CHUNK_BYTES
    ) -> ChunkedDocuments:
        total_bytes = (
            documents.agg(
                F.sum(octet_length("text") + lit(_ROW_OVERHEAD_BYTES).cast("bigint"))
            ).first()[0]
            or 0
        )
        chunk_count = max(
            math.ceil(total_bytes / chunk_bytes), task_slots(documents.sparkSession)
        )
        chunk_id = pmod(xxhash64("doc_id", "text"), lit(chunk_count)).cast("int")
        return cls(
            documents.withColumn("chunk", chunk_id).repartition("chunk"), chunk_count
        )

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return self.rows.groupBy("chunk").applyInArrow(
            lambda chunk: func(chunk), schema
        )

    def apply_with(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each chunk with its lookup responses and apply ``func`` to the pair."""
        cogrouped = self.rows.groupBy("chunk").cogroup(responses.groupBy("chunk"))
        return cogrouped.applyInArrow(
            lambda chunk, chunk_responses: func(chunk, chunk_responses), schema
        )


class ShardedLookup(NamedTuple):
    """A lookup defined by its entry fields and a function that maps a shard's entries to one response byte each."""

    fields: Mapping[str, type]
    answer: Callable[..., np.ndarray]

    @property
    def schema(self) -> str:
        return ", ".join(
            ["chunk int", "shard int", *(f"{name} binary" for name in self.fields)]
        )

    def letters(
        self,
        chunk: pa.Table,
        sorted_hashes: np.ndarray,
        shard_count: int,
        **fields: np.ndarray,
    ) -> pa.Table:
        """Pack a chunk's entries into one request row per shard."""
        shard_ids = ((sorted_hashes >> 32) * np.uint64(shard_count) >> 32).astype(
            np.int32
        )
        offsets = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(shard_ids))
        packed = {
            name: pack(fields[name].astype(dtype, copy=False), offsets)
            for name, dtype in self.fields.items()
        }
        chunk_ids = np.full(len(offsets) - 1, chunk["chunk"][0].as_py(), np.int32)
        return pa.table(
            {"chunk": chunk_ids, "shard": shard_ids[offsets[:-1]], **packed}
        )

    def replies(self, requests: DataFrame) -> DataFrame:
        def process_shard(shard):
            unpacked = [
                unpack(shard[name], dtype) for name, dtype in self.fields.items()
            ]
            responses = self.answer(*(values for values, _ in unpacked)).astype(
                np.uint8
            )
            return shard.select(["chunk", "shard"]).append_column(
                "answers", pack(responses, unpacked[0][1])
            )

        return requests.groupBy("shard").applyInArrow(
            process_shard, "chunk int, shard int, answers binary"
        )


def decode_responses(responses: pa.Table) -> np.ndarray:
    """Unpack a chunk's response bytes in the same order as its request entries."""
    return unpack(responses.sort_by("shard")["answers"], np.uint8)[0]
