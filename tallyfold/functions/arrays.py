"""Convert batches of feature vectors between Arrow and NumPy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_PACKED_TYPES = (np.int8, np.int16, np.float32, np.float64)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat_values = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat_values.reshape(len(vectors), len(flat_values) // max(len(vectors), 1))


def to_list_array(
    flat_values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``flat_values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), flat_values
    )


def to_arrow(values: np.ndarray | pa.Array | dict) -> pa.Array:
    """Convert to an Arrow array: scalars from a vector, lists from a matrix, structs from a dict of either."""
    if isinstance(values, dict):
        return pa.StructArray.from_arrays(
            [to_arrow(field) for field in values.values()], list(values)
        )
    if isinstance(values, np.ndarray) and values.ndim == 2:
        return to_list_array(values.ravel(), np.full(len(values), values.shape[1]))
    return values if isinstance(values, pa.Array) else pa.array(values)


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialise each row as one byte string, which Spark shuffles much faster than an array."""
    data_buffer = pa.py_buffer(np.ascontiguousarray(matrix))
    offsets = pa.py_buffer(
        np.arange(len(matrix) + 1, dtype=np.int32)
        * (data_buffer.size // max(len(matrix), 1))
    )
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, offsets, data_buffer])


def from_binary(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialise the output of :func:`to_binary` into a matrix."""
    fixed_size_array = packed.combine_chunks().cast(pa.binary(len(packed[0].as_py())))
    byte_width = fixed_size_array.type.byte_width
    data_buffer = fixed_size_array.buffers()[1].slice(
        fixed_size_array.offset * byte_width, len(fixed_size_array) * byte_width
    )
    return np.frombuffer(data_buffer, dtype).reshape(len(fixed_size_array), -1)


def pack_vectors(vectors: np.ndarray) -> pa.Array:
    """Serialise each vector using its smallest lossless dtype. Equal vectors produce identical bytes."""
    chunks = []
    chunk_indices = []
    remaining_indices = np.arange(len(vectors))
    for dtype in _PACKED_TYPES:
        with np.errstate(over="ignore", invalid="ignore"):
            cast_vectors = vectors.astype(dtype)
        is_lossless = (cast_vectors == vectors).all(axis=1) | (dtype is np.float64)
        # Adding zero normalises -0.0 to 0.0.
        chunks.append(to_binary(cast_vectors[is_lossless] + dtype(0)))
        chunk_indices.append(remaining_indices[is_lossless])
        if is_lossless.any():
            remaining_indices = remaining_indices[~is_lossless]
            vectors = vectors[~is_lossless]
    return pa.concat_arrays(chunks).take(np.concatenate(chunk_indices).argsort())


def unpack_vectors(packed: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Deserialise the output of :func:`pack_vectors` into a matrix."""
    vectors = np.empty((len(packed), width))
    byte_lengths = pc.binary_length(packed).to_numpy()
    for dtype in _PACKED_TYPES:
        row_mask = byte_lengths == width * np.dtype(dtype).itemsize
        if row_mask.any():
            vectors[row_mask] = from_binary(
                pa.chunked_array(packed.filter(row_mask)), dtype
            )
    return vectors


def map_vectors(
    func: Callable,
    return_type: str,
    *columns: str,
    rows_at_once: int = 10_000,
    read: Callable = to_matrix,
) -> Column:
    """Apply ``func`` to batches of rows as an Arrow UDF. It may return anything :func:`to_arrow` accepts.

    The first of ``columns`` is converted to a matrix by ``read``; any others are passed as 1-D arrays.
    """

    def process_batch(*batch: pa.Array) -> pa.Array:
        inputs = [
            read(batch[0]),
            *(column.to_numpy(zero_copy_only=False) for column in batch[1:]),
        ]
        chunks = row_slices(len(batch[0]), rows_at_once)
        return pa.concat_arrays(
            [to_arrow(func(*(values[chunk] for values in inputs))) for chunk in chunks]
        )

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for inferred filters.
    return arrow_udf(process_batch, return_type).asNondeterministic()(*columns)


def row_slices(row_count: int, chunk_size: int) -> list[slice]:
    """Return slices that cover ``row_count`` rows in chunks, to keep temporary matrices small."""
    chunk_size = max(chunk_size, 1)
    return [
        slice(start, start + chunk_size) for start in range(0, row_count, chunk_size)
    ]


def downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast to the first of int16 and float32 that is lossless, or return the values unchanged."""
    with np.errstate(over="ignore", invalid="ignore"):
        candidates = (values.astype(dtype) for dtype in (np.int16, np.float32))
        return next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, values)
            ),
            values,
        )


def steadied(values: np.ndarray) -> np.ndarray:
    """Round the values to about nine significant digits.

    The last digits of a floating-point aggregate depend on the order in which Spark merges partial results. An
    iterative fit would amplify that noise, so its inputs are rounded to make them reproducible across runs.
    """
    mantissas, exponents = np.frexp(values)
    return np.ldexp(np.rint(mantissas * 2**30), exponents - 30)


def with_intercept(vectors: np.ndarray) -> np.ndarray:
    """Return the vectors with an intercept column of ones appended."""
    design_matrix = np.ones((len(vectors), vectors.shape[1] + 1))
    design_matrix[:, :-1] = vectors
    return design_matrix
