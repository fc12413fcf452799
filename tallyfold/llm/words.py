"""Vectorised word tokenization and sliding-window hashing for batches of texts, using flat arrays inside a task."""

from __future__ import annotations

import ctypes
import gc
import platform
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyfold.functions.arrays import row_slices
from tallyfold.functions.hashing import mix_hash

SLICE_BYTES = 4 * 2**20
_WORDS_PER_BATCH = 16_000
# Odd multipliers with well-distributed bits.
_LEFT_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_EIGHT_SPACES = np.uint64(0x2020202020202020)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. ``codes`` indexes ``vocabulary``; text i is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        """Split texts into words on ASCII whitespace (spaces, tabs and line breaks)."""
        trimmed = pc.ascii_trim_whitespace(to_contiguous(texts))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy().astype(np.int64),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return owners(self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, independent of the other texts in the batch."""
        return hash_strings(self.vocabulary, seed)[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by the windows at ``starts``, which must be distinct."""
        deltas = np.zeros(len(self.codes) + 1, np.int8)
        deltas[starts] += 1
        deltas[starts + width] -= 1
        return deltas[:-1].cumsum(dtype=np.int32) > 0


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word and the word count of each text.

    Splits words the same way as :class:`TokenizedTexts`, but without building a vocabulary.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    content = np.frombuffer(
        b" ".join([b"", *encoded.to_numpy(zero_copy_only=False), b" " * 8]), np.uint8
    )
    is_space = (content == ord(" ")) | (
        content - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))

    def hash_blocks(
        offsets: np.ndarray,
        remaining_bytes: np.ndarray,
        block_indices: np.ndarray | int,
    ) -> np.ndarray:
        """Hash up to eight bytes at each offset. Words contain no spaces, so only bytes past a word's end become zero."""
        return mix_hash(
            (uint64_view[offsets] ^ _EIGHT_SPACES)
            << (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64),
            block_indices,
        )

    hashes = np.empty(len(starts), np.uint64)
    for batch_slice in row_slices(len(starts), _WORDS_PER_BATCH):
        batch_starts = starts[batch_slice]
        batch_lengths = lengths[batch_slice]
        hashes[batch_slice], long_word_indices = hash_blocks(
            batch_starts, batch_lengths, 0
        ), np.flatnonzero(batch_lengths > 8)
        tail_block_counts = (batch_lengths[long_word_indices] - 1) >> 3
        word_indices, block_indices = long_word_indices.repeat(
            tail_block_counts
        ), concat_ranges(1, tail_block_counts)
        tail_hashes = hash_blocks(
            batch_starts[word_indices] + 8 * block_indices,
            batch_lengths[word_indices] - 8 * block_indices,
            block_indices,
        )
        np.add.at(hashes[batch_slice], word_indices, tail_hashes)
    return hashes, np.diff(
        starts.searchsorted(
            lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        )
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive hashes by repeatedly doubling the window length."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * _LEFT_MULTIPLIER
        combined += hashes[step:]
        combined ^= combined >> 32
        combined *= _MIX_MULTIPLIER
        hashes = combined
        current_width = current_width + step
    return hashes


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort 64-bit hashes in ascending order and return them with their original indices.

    Sorting values is much faster than argsort, so the indices are packed into the low bits of the sort keys. The few
    hashes this leaves out of order are then re-sorted.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    keys = hashes & ~index_mask
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    order = (keys & index_mask).view(np.int64)
    hashes = hashes[order]
    colliding_prefixes = np.unique(keys[1:][hashes[1:] < hashes[:-1]] & ~index_mask)
    starts = keys.searchsorted(colliding_prefixes)
    indices = concat_ranges(
        starts, keys.searchsorted(colliding_prefixes | index_mask, "right") - starts
    )
    sorted_indices = indices[np.argsort(hashes[indices], kind="stable")]
    hashes[indices], order[indices] = hashes[sorted_indices], order[sorted_indices]
    return hashes, order


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded, [seed] * len(encoded)),
        np.uint64,
        len(encoded),
    )


def to_contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``SLICE_BYTES`` of text to limit memory usage."""
    for batch in batches:
        slice_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // SLICE_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(slice_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)
    _release_memory()


def _release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise retain their peak memory."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment ``values[offsets[i]:offsets[i + 1]]``."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value, which Spark transfers much faster than an array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack` into the original values and offsets."""
    lengths = pc.binary_length(packed).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)), dtype
    ), lengths_to_offsets(lengths)
