"""I/O helpers for small files and tables on any Hadoop-compatible file system."""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyfold.session import checkpoint, scratch_folder

# Name prefixes of the entries that a completed or interrupted Spark write leaves in its output directory.
_SPARK_FILES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging",
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return [entry.getPath().getName() for entry in entries]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory accessible to all executors and delete it on exit."""
    temp_dir = scratch_folder(spark, label)
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: object) -> None:
    write_bytes(spark, path, json.dumps(document, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> dict | list:
    if not exists(spark, path):
        raise FileNotFoundError(path)
    return json.loads(read_bytes(spark, path))


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON completion marker, which is written last. Return None if it is missing or truncated."""
    try:
        return read_json(spark, path)
    except (FileNotFoundError, json.JSONDecodeError):
        return None


def clear_marker(spark: SparkSession, path: str) -> None:
    """Invalidate a completion marker before an overwrite, so a failure never exposes a mix of old and new files."""
    write_json(spark, path, None)


def write_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    write_bytes(spark, path, buffer.getvalue())


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(read_bytes(spark, path)), allow_pickle=False))


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that only overwrites previous Spark output at ``path``.

    A directory containing anything other than Spark output files is rejected, so a mistyped path cannot cause data
    loss. If ``df`` reads from the target directory, it is checkpointed first.
    """
    spark = df.sparkSession
    if exists(spark, path):
        names = list_folder(spark, path)
        if is_file(spark, path) or not all(
            name.startswith(_SPARK_FILES) for name in names
        ):
            raise FileExistsError(
                f"{path} holds something other than an earlier output"
            )
        if {name for name in names if name.startswith("part-")} & {
            file.rsplit("/")[-1] for file in df.inputFiles()
        }:
            df = checkpoint(df)
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at ``path``."""
    return spark.read.parquet(escape_glob(path))
