"""Public tokenizer vocabularies, loaded once from any Spark-supported file system and applied inside tasks."""

from __future__ import annotations

import binascii
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tallyfold.llm.words import lengths_to_offsets, pack, concat_ranges, unpack
from tallyfold.operators.bounded import BROADCAST_BYTES, SizeLimitError
from tallyfold.sources import files

BYTE_PAIR_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
# Delimits pieces. No piece can contain it, because texts are split at a space followed by a letter.
_SEPARATOR = "\0 x"
# Size limit of an encoder's token count cache, which holds the first distinct pieces it sees.
REMEMBERED_BYTES = 4 * 2**20


def broadcast_vocabulary(
    spark: SparkSession, file_name: str, folder: str | None = None
) -> Broadcast:
    """Broadcast the bytes of a vocabulary file in ``folder``, which defaults to the local path in ``TOKENIZER_DIR``."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    content = files.read_bytes(spark, f"{folder}/{file_name}")
    if len(content) > BROADCAST_BYTES:
        raise SizeLimitError(f"{file_name} is too large for a vocabulary")
    return spark.sparkContext.broadcast(content)


class BytePairEncoder:
    """Byte-level BPE encoder built from a rank file. Matches tiktoken's output, but encodes each distinct word once."""

    def __init__(self, rank_file: bytes):
        fields = rank_file.split()
        ranks = dict(
            zip(
                map(binascii.a2b_base64, fields[::2]),
                map(int, fields[1::2]),
                strict=True,
            )
        )
        self.free_id = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "pieces",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: self.free_id},
        )
        self._token_bytes = np.zeros(self.free_id, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._known = pa.array([], pa.binary())
        self._known_counts = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        distinct_pieces, codes, piece_offsets = self._pieces(texts)
        token_ids, token_offsets = self._merged(distinct_pieces)
        lengths = np.diff(token_offsets)[codes]
        return (
            token_ids[concat_ranges(token_offsets[codes], lengths)],
            lengths_to_offsets(lengths)[piece_offsets],
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        distinct_pieces, codes, piece_offsets = self._pieces(texts)
        cached_indices = (
            pc.index_in(self._known, distinct_pieces)
            .fill_null(len(distinct_pieces))
            .to_numpy()
        )
        counts = np.zeros(len(distinct_pieces) + 1, np.int64)
        counts[cached_indices] = self._known_counts
        uncached_indices = np.flatnonzero(counts[:-1] == 0)
        uncached_pieces = distinct_pieces.take(uncached_indices)
        counts[uncached_indices] = np.diff(self._merged(uncached_pieces)[1])
        if self._known.nbytes + uncached_pieces.nbytes <= REMEMBERED_BYTES:
            self._known = pa.concat_arrays([self._known, uncached_pieces])
            self._known_counts = np.append(self._known_counts, counts[uncached_indices])
        return np.diff(lengths_to_offsets(counts[codes])[piece_offsets])

    def _merged(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the concatenated token ids and each piece's offset into them.

        A piece that starts a word needs no leading separator, unless its first bytes could complete one.
        """
        content, offsets = unpack(pieces, np.uint8)
        first_byte, second_byte = (
            content.take(offsets[:-1] + i, mode="clip") for i in (0, 1)
        )
        skip_separator = (
            (np.diff(offsets) > 1)
            & (first_byte == ord(" "))
            & ~np.isin(second_byte, (*_WHITESPACE_LEAD_BYTES, ord(_SEPARATOR[-1])))
        )
        insert_offsets = offsets[:-1][~skip_separator]
        separator = np.frombuffer(_SEPARATOR.encode(), np.uint8)
        joined = np.insert(
            content,
            insert_offsets.repeat(len(separator)),
            np.tile(separator, len(insert_offsets)),
        )
        token_ids = self._encoding.encode_to_numpy(
            joined.tobytes().decode(), allowed_special="all"
        )
        token_ids = token_ids[token_ids != self.free_id]
        return token_ids, lengths_to_offsets(self._token_bytes[token_ids]).searchsorted(
            offsets
        )

    @staticmethod
    def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts before each space that starts a word. No token crosses such a boundary.

        Returns the distinct pieces, each piece's dictionary index, and the offset of each text's first piece.
        """
        content, text_offsets = unpack(texts.cast(pa.binary()), np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[:-2] = content[:-1] == ord(" ")
        # As signed bytes, only printable ASCII compares greater than a space, and it needs no whitespace check.
        ambiguous_offsets = np.flatnonzero(
            is_boundary[:-2] & (content[1:].view(np.int8) <= ord(" "))
        )
        is_boundary[ambiguous_offsets] = ~np.isin(
            content[ambiguous_offsets + 1], _WHITESPACE_LEAD_BYTES
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pack(content, boundaries).dictionary_encode()
        return (
            pieces.dictionary,
            pieces.indices.to_numpy(),
            boundaries.searchsorted(text_offsets),
        )


class ByteFallbackDetector:
    """Detects characters that a SentencePiece vocabulary can encode only through byte fallback."""

    def __init__(self, model_file: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_file)

    def __call__(self, character: str) -> bool:
        return any(map(self._model.is_byte, self._model.encode(character)))
