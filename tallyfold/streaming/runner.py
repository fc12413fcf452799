"""Parquet streaming source and micro-batch query runner."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyfold.sources import files

# Each task sorts its whole partition of a micro-batch before updating state, using about 10x the input file size.
FILE_BYTES_PER_PARTITION = 16 * 2**20
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    pattern = (
        f"{files.escape_glob(path[:-1])}[{path[-1]}]"
        if files.is_file(spark, path)
        else files.escape_glob(path)
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger settings for a streaming query.

    Without an ``interval`` such as "30 seconds", the query processes all available data and stops.
    """

    progress_folder: str
    interval: str | None = None
    min_partitions: int = 0

    def sized_for(self, spark: SparkSession, *sources: str) -> Run:
        """Return a copy with enough state partitions to bound the input per task, based on the size of ``sources``.

        Spark fixes the number of state partitions when a query first starts and keeps it across restarts.
        """
        input_bytes = sum(files.size(spark, source) for source in sources)
        return replace(
            self, min_partitions=math.ceil(input_bytes / FILE_BYTES_PER_PARTITION)
        )

    def start(
        self,
        df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_fn(batch_df, batch_id)`` per micro-batch. A restart may replay the last batch with the same id.

        Late data is always accepted, so state per id or case never expires. Unless the session configures a state
        store provider, that state is kept in RocksDB, which is not limited by executor memory.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.progress_folder
        )
        writer = writer.trigger(**trigger).foreachBatch(batch_fn)
        conf, overrides = df.sparkSession.conf, {}
        if mode != "complete" and not conf.get(_STATE_STORE_PROVIDER_KEY, None):
            overrides[_STATE_STORE_PROVIDER_KEY] = _ROCKSDB
        if self.min_partitions > int(conf.get(_SHUFFLE_PARTITIONS_KEY)):
            overrides[_SHUFFLE_PARTITIONS_KEY] = str(self.min_partitions)
        original_settings = {key: conf.get(key, None) for key in overrides}
        _configure(df.sparkSession, overrides)
        try:
            return writer.start()
        finally:
            _configure(df.sparkSession, original_settings)


def _configure(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
