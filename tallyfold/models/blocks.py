"""Training rows cached as NumPy blocks, for iterative algorithms that make hundreds of passes over the data.

This is the only module that computes on RDDs. A pass maps each block to a few model-sized arrays and sums them;
there is nothing for the query optimiser to improve, and planning a query for every pass would double its overhead.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from tallyfold.functions.arrays import downcast_lossless, row_slices, to_matrix
from tallyfold.session import shared_folder, task_slots

# Below this many rows, the overhead of another task outweighs the added parallelism.
MIN_PARTITION_ROWS = 4_096
# Estimated assuming float64 values. Most blocks use narrower dtypes, and a task reads one block at a time.
MAX_PARTITION_BYTES = 256 * 2**20
# Integer sums over a block can rely on this limit, regardless of the configured Arrow batch size.
MAX_BLOCK_ROWS = 2**15
FAN_IN = 16
# Partial sums up to this total size are collected to the driver to avoid a shuffle.
COLLECT_BYTES = 8 * 2**20
_INLINE_BYTES = 1_000_000


class Block(NamedTuple):
    """A batch of training rows; every field has one entry per row."""

    ids: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Block:
        return Block(*(field[rows] for field in self))

    def only(self, fold: int) -> Block:
        return self.take(self.folds == fold)

    def without(self, fold: int | None) -> Block:
        return self if fold is None else self.take(self.folds != fold)


class SerialisedFunction:
    """A function wrapper that is serialised once for reuse across passes and unpickles as the original function."""

    def __init__(self, function: Callable):
        self._function = function
        self._content = cloudpickle.dumps(function)

    def __call__(self, *args: object) -> object:
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._content,)


def _freeze_worker_gc() -> None:
    """Exclude a worker's loaded libraries from post-task garbage collection, which takes longer than a short pass."""
    if gc.get_freeze_count() < len(gc.get_objects()):
        gc.collect()
        gc.freeze()


def _partition_count(row_count: int, width: int, slots: int) -> int:
    """Choose a partition count. Counts above ``slots`` round up to full task waves, as a pass waits for its last task."""
    parallelism = min(math.ceil(row_count / MIN_PARTITION_ROWS), slots)
    count = max(parallelism, math.ceil(row_count * width * 8 / MAX_PARTITION_BYTES), 1)
    return count if count <= slots else min(slots * math.ceil(count / slots), row_count)


class BlockDataset:
    """A cached, distributed collection of blocks. Lost partitions are recomputed from their lineage.

    ``partition_count`` is the number of row partitions; each lane (see :meth:`in_lanes`) runs one task per partition.
    """

    def __init__(self, rdd: RDD, row_count: int, partition_count: int):
        self._rdd = rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._row_count = row_count
        self.partition_count = partition_count
        self.partition_rows = math.ceil(row_count / partition_count)

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        row_count: int,
        width: int,
        change: Callable = lambda block: block,
    ) -> BlockDataset:
        """Hash-partition rows by id and pack them into blocks that are balanced and independent of input order.

        Blocks are transformed by ``change`` before caching. Partitions are sized for ``width`` values per row.
        """
        shared_folder(rows.sparkSession)
        partition_count = _partition_count(
            row_count, width, task_slots(rows.sparkSession)
        )

        def serialise_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterable[pa.RecordBatch]:
            for batch in (
                input_batch[row_slice]
                for input_batch in batches
                for row_slice in row_slices(input_batch.num_rows, MAX_BLOCK_ROWS)
            ):
                fields = [
                    batch[name].to_numpy() for name in ("row_id", "label", "fold")
                ]
                values = downcast_lossless(to_matrix(batch["features"]))
                yield pa.record_batch({"block": [pickle.dumps([*fields, values])]})

        sorted_rows = rows.repartition(partition_count, "row_id").sortWithinPartitions(
            "row_id"
        )
        serialised_blocks = sorted_rows.mapInArrow(serialise_blocks, "block binary")
        return cls(
            serialised_blocks.rdd.map(
                lambda row: change(Block(*pickle.loads(row.block)))
            ),
            row_count,
            partition_count,
        )

    def total(
        self, map_fn: Callable[[Block], Sequence[np.ndarray]], size: int = 0
    ) -> Sequence[np.ndarray]:
        """Apply ``map_fn`` to each block and sum the resulting arrays element-wise in one pass.

        Uses a tree reduction in partition order. ``treeReduce`` adds in arrival order, which would make rounding
        nondeterministic. ``size`` is the arrays' size in bytes; unless it is small, only the final sum is collected.
        """

        def sum_partials(
            results: Iterable[Sequence[np.ndarray]],
        ) -> Sequence[np.ndarray] | None:
            return reduce(
                lambda acc, arrays: (
                    arrays if acc is None else list(map(np.add, acc, arrays))
                ),
                results,
                None,
            )

        def sum_in_order(
            indexed_partials: Iterable[tuple[int, Sequence[np.ndarray] | None]],
        ) -> Sequence[np.ndarray] | None:
            return sum_partials(
                arrays
                for _, arrays in sorted(indexed_partials, key=lambda pair: pair[0])
                if arrays is not None
            )

        def aggregate_partition(
            partition_index: int, blocks: Iterable
        ) -> list[tuple[int, Sequence[np.ndarray] | None]]:
            _freeze_worker_gc()
            return [(partition_index, sum_partials(map(load_map_fn(), blocks)))]

        with self._shipped(map_fn) as load_map_fn:
            partials = self._rdd.mapPartitionsWithIndex(aggregate_partition)
            count, fan_in = self.partition_count, FAN_IN
            while count > fan_in or count > 1 and count * size > COLLECT_BYTES:
                count = math.ceil(count / fan_in)
                partials = partials.groupBy(
                    lambda pair: pair[0] // fan_in, count
                ).mapValues(sum_in_order)
            sums = sum_in_order(partials.collect())
        if count < self.partition_count:
            # Otherwise the shuffle files from hundreds of passes stay on disk until the next garbage collection.
            partials.cleanShuffleDependencies()
        return sums

    def total_by_key(
        self,
        map_fn: Callable[..., dict[int, np.ndarray]],
        finalise_fn: Callable,
        size: int,
    ) -> dict:
        """Apply ``map_fn`` to each block, sum the arrays by key in one pass, and return ``finalise_fn(key, sum)`` per key.

        The arrays must hold integer values, so their sums are order-independent. ``size`` is their size in bytes across
        all keys. Unless it is small, the sums are reduced and finalised on the executors.
        """

        def sum_by_key(
            pairs: Iterable[tuple[int, np.ndarray]],
        ) -> Iterable[tuple[int, np.ndarray]]:
            sums = {}
            for key, values in pairs:
                sums[key] = sums[key] + values if key in sums else values
            return sums.items()

        def aggregate_partition(
            partition_index: int, blocks: Iterable
        ) -> Iterable[tuple[tuple[int, int], np.ndarray]]:
            _freeze_worker_gc()
            pairs = (pair for block in blocks for pair in map_fn(block).items())
            return (
                ((key, partition_index % partition_count), values)
                for key, values in sum_by_key(pairs)
            )

        count = partition_count = self.partition_count
        lane_count = self._rdd.getNumPartitions() // count
        fan_in = FAN_IN
        partials = self._rdd.mapPartitionsWithIndex(aggregate_partition)
        while count > 1 and count * size > COLLECT_BYTES:
            count = math.ceil(count / fan_in)
            rekeyed = partials.map(
                lambda pair: ((pair[0][0], pair[0][1] // fan_in), pair[1])
            )
            partials = rekeyed.reduceByKey(
                np.add, count * lane_count, lambda key: key[0] + key[1] * lane_count
            )
        if count == 1:
            return dict(
                partials.map(
                    lambda pair: (pair[0][0], finalise_fn(pair[0][0], pair[1]))
                ).collect()
            )
        return {
            key: finalise_fn(key, sums)
            for key, sums in sum_by_key((key, v) for (key, _), v in partials.collect())
        }

    def in_lanes(self, transforms: Sequence[Callable]) -> BlockDataset:
        """Apply each transform to every block in its own set of tasks (a lane) and union the results, without a shuffle."""
        union_rdd = self._rdd.context.union(
            [self._rdd.map(transform) for transform in transforms]
        )
        return BlockDataset(union_rdd, self._row_count, self.partition_count)

    def map(self, change: Callable, durable: bool = False) -> BlockDataset:
        """Transform each block, caching the result on first use. ``durable`` also checkpoints it to truncate the lineage."""
        # Broadcast the function to keep it out of the lineage, which is serialised with every downstream task.
        broadcast_fn = self._rdd.context.broadcast(cloudpickle.dumps(change))
        rdd = self._rdd.mapPartitions(
            lambda blocks: map(pickle.loads(broadcast_fn.value), blocks)
        )
        transformed = BlockDataset(rdd, self._row_count, self.partition_count)
        if durable:
            transformed._rdd.checkpoint()
        return transformed

    def __enter__(self) -> BlockDataset:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        self._rdd.unpersist()

    @contextmanager
    def _shipped(self, function: Callable) -> Iterator[Callable[[], Callable]]:
        """Yield a loader that deserialises ``function`` in the tasks of one pass.

        Spark would broadcast a large function automatically, but would leave every pass's copy on disk.
        """
        serialised_fn = cloudpickle.dumps(function)
        if len(serialised_fn) < _INLINE_BYTES:
            yield lambda: pickle.loads(serialised_fn)
            return
        broadcast_fn = self._rdd.context.broadcast(serialised_fn)
        try:
            yield lambda: pickle.loads(broadcast_fn.value)
        finally:
            broadcast_fn.destroy()
