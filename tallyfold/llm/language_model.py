"""Score documents with a log-bilinear language model trained on the whole corpus.

A token is an ASCII-lower-cased word or the end-of-text marker. Its probability has two factors. First, the network
predicts its *symbol* (word class) from the preceding symbols: the most frequent words each have a dedicated symbol,
and the rest are hashed into shared symbols by suffix. Second, the word's probability within its symbol comes from
add-one smoothed training counts, with one slot reserved for unseen words. Both distributions sum to one, and the
network size stays fixed as the vocabulary table grows.

Training uses a few rounds of parameter averaging. In each round, tasks start from the same parameters and train on
their own shard of the documents, and Spark averages the results. Every document is used in exactly one round.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from tallyfold.functions.arrays import to_list_array
from tallyfold.llm.log_bilinear import BOUNDARY, LogBilinearNetwork
from tallyfold.llm.tables import select_id_and_text, scratch_tables
from tallyfold.llm.words import (
    TokenizedTexts,
    to_contiguous,
    hash_strings,
    pack,
    segment_sums,
    slice_batches,
    unpack,
)
from tallyfold.session import checkpoint, ensure_min_partitions

_MAX_COMMON_BYTES = 64
# Bounds memory, as scoring holds a few matrices with one entry per pair of symbols.
_MAX_SYMBOLS = 4_096
# Parameter deltas are summed as integer multiples of this step, so their average does not depend on task order.
_QUANTISATION_STEP = 2.0**-20


@dataclass(frozen=True)
class Settings:
    """Model and training settings.

    ``common_words`` limits how many word counts are broadcast. Rarer words are joined instead, with the same result.
    """

    context: int = 2
    dimensions: int = 24
    own_symbols: int = 511
    shared_symbols: int = 512
    noise_count: int = 32
    learning_rate: float = 0.01
    rounds: int = 4
    task_tokens: int = 2**19
    common_words: int = 2**18
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(
                self.context,
                self.dimensions,
                self.shared_symbols,
                self.noise_count,
                self.rounds,
            )
            < 1
        ):
            raise ValueError(
                "context, dimensions, shared_symbols, noise_count and rounds must be at least 1"
            )
        if self.own_symbols > self.common_words or self.symbol_count > _MAX_SYMBOLS:
            raise ValueError(
                f"own_symbols must not exceed common_words, nor all symbols {_MAX_SYMBOLS:,}"
            )

    @property
    def symbol_count(self) -> int:
        return 1 + self.own_symbols + self.shared_symbols


class _Lexicon(NamedTuple):
    """A broadcast table of the most frequent words and their counts, sorted by descending count."""

    common: Broadcast
    settings: Settings

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count, using a count of 0 for words missing from the broadcast table."""
        table, settings = self.common.value, self.settings
        ranks = (
            pc.index_in(words, to_contiguous(table["word"])).fill_null(-1).to_numpy()
        )
        suffixes = pc.utf8_slice_codeunits(words, -3).dictionary_encode()
        suffix_buckets = (
            hash_strings(suffixes.dictionary) % settings.shared_symbols
        ).astype(np.int32)
        has_own_symbol = (ranks >= 0) & (ranks < settings.own_symbols)
        symbols = 1 + np.where(
            has_own_symbol,
            ranks,
            settings.own_symbols + suffix_buckets[suffixes.indices.to_numpy()],
        )
        return symbols.astype(np.uint16), np.append(table["count"].to_numpy(), 0)[ranks]


class LanguageModel(NamedTuple):
    """A trained network and its vocabulary statistics.

    ``counts`` covers every training word, ``masses`` holds the add-one smoothed total for each symbol, and
    ``text_count`` is the number of end-of-text tokens.
    """

    counts: DataFrame
    lexicon: _Lexicon
    masses: np.ndarray
    network: LogBilinearNetwork
    text_count: int
    token_count: int
    type_count: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and two log10 probabilities per input row.

        ``score`` comes from the model and ``base_score`` from an add-one smoothed unigram baseline. A null or empty
        text is a single end-of-text token. Rows with null or duplicate ids are scored independently.
        """
        lexicon = self.lexicon
        network = self.network
        log_masses = np.log10(self.masses)

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                words = _tokenize(batch)
                vocab_symbols, vocab_counts = lexicon.look_up(words.vocabulary)
                symbols, offsets = _append_end_tokens(vocab_symbols[words.codes], words)
                log_unit_probs = (
                    network.log_probabilities(symbols, offsets) / math.log(10)
                    - log_masses[symbols]
                )
                is_rare = (vocab_counts == 0)[words.codes]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_words": words.counts,
                        "n_common": segment_sums(~is_rare, words.offsets),
                        "log_shares": segment_sums(log_unit_probs, offsets),
                        "log_counts": segment_sums(
                            np.log10(vocab_counts + 1)[words.codes], words.offsets
                        ),
                        "rare": to_list_array(
                            words.vocabulary.take(words.codes[is_rare]),
                            segment_sums(is_rare, words.offsets),
                        ),
                    }
                )

        schema = "doc_id long, n_words long, n_common long, log_shares double, log_counts double, rare array<string>"
        partial_scores = ensure_min_partitions(
            select_id_and_text(documents)
        ).mapInArrow(score_batches, schema)
        with scratch_tables(documents.sparkSession, "language-scores") as materialize:
            partial_scores = materialize(
                partial_scores.withColumn("row_no", monotonically_increasing_id())
            )
            rare_word_stats = (
                partial_scores.select("row_no", explode("rare").alias("word"))
                .join(self.counts, "word")
                .groupBy("row_no")
                .agg(
                    count("*").alias("n_rare"),
                    F.sum(log10(col("count") + 1)).alias("log_rare"),
                )
            )
            log_counts_expr = (
                f"log_counts + coalesce(log_rare, 0) + log10({self.text_count + 1})"
            )
            scores = partial_scores.join(rare_word_stats, "row_no", "left").selectExpr(
                "doc_id",
                "n_words + 1 AS n_tokens",
                f"n_common + coalesce(n_rare, 0) + {min(self.text_count, 1)} AS n_known",
                f"{log_counts_expr} - n_tokens * log10({self.token_count + self.type_count + 1}) AS base_score",
                f"{log_counts_expr} + log_shares AS score",
            )
            return checkpoint(scores)


def train(documents: DataFrame, settings: Settings = Settings()) -> LanguageModel:
    """Count every word in the documents and train the network on every token.

    The model does not depend on input partitioning. Duplicate rows count once per occurrence. For empty input,
    every token is unknown and all symbols are equally likely.
    """
    texts = ensure_min_partitions(select_id_and_text(documents))
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, count long"
    )
    word_counts = checkpoint(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    short_words = word_counts.where(octet_length("word") <= _MAX_COMMON_BYTES)
    top_words = (
        _get_top_words(short_words, settings.common_words).toArrow().combine_chunks()
    )
    lexicon = _Lexicon(texts.sparkSession.sparkContext.broadcast(top_words), settings)

    token_counts, type_counts = _count_by_symbol(word_counts, lexicon)
    token_counts[BOUNDARY] = text_count = documents.count()
    masses = token_counts + type_counts + 1
    network = _train_network(
        texts, lexicon, masses / masses.sum(), int(token_counts.sum())
    )
    vocab_size = int(type_counts.sum()) + min(text_count, 1)
    return LanguageModel(
        word_counts,
        lexicon,
        masses,
        network,
        text_count,
        int(token_counts.sum()),
        vocab_size,
    )


def _tokenize(batch: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(batch["text"]))


def _append_end_tokens(
    symbols: np.ndarray, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(symbols, words.offsets[1:], BOUNDARY), words.offsets + np.arange(
        len(words.offsets)
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in map(_tokenize, slice_batches(batches)):
        yield pa.record_batch(
            {"word": words.vocabulary, "count": np.bincount(words.codes)}
        )


def _get_top_words(word_counts: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent words, pre-filtering on a minimum count to keep the final sort small."""
    histogram = word_counts.groupBy(length(F.bin("count")) - 1).count().collect()
    min_count, cumulative_words = 0, 0
    for log2_count, bucket_size in sorted(histogram, reverse=True):
        if cumulative_words < limit:
            min_count = 2**log2_count
            cumulative_words = cumulative_words + bucket_size
    return (
        word_counts.where(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(limit)
    )


def _count_by_symbol(word_counts: DataFrame, lexicon: _Lexicon) -> np.ndarray:
    """Count the training tokens and distinct words for each symbol."""

    def assign_symbols(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "symbol": lexicon.look_up(batch["word"])[0].astype(int),
                    "count": batch["count"],
                }
            )

    symbol_counts = word_counts.mapInArrow(assign_symbols, "symbol long, count long")
    totals = np.zeros((2, lexicon.settings.symbol_count), np.int64)
    for symbol, *sums in (
        symbol_counts.groupBy("symbol").agg(F.sum("count"), count("*")).collect()
    ):
        totals[:, symbol] = sums
    return totals


def _train_network(
    texts: DataFrame, lexicon: _Lexicon, frequencies: np.ndarray, token_count: int
) -> LogBilinearNetwork:
    settings = lexicon.settings
    shard_count = settings.rounds * max(
        math.ceil(token_count / settings.rounds / settings.task_tokens), 1
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _tokenize(batch)
            symbols = lexicon.look_up(words.vocabulary)[0][words.codes]
            yield pa.record_batch(
                {
                    "share": batch["share"],
                    "symbols": pack(*_append_end_tokens(symbols, words)),
                }
            )

    sharded_texts = texts.select(
        "text", pmod(xxhash64("doc_id", "text"), lit(shard_count)).alias("share")
    )
    network = LogBilinearNetwork.untrained(
        frequencies, settings.context, settings.dimensions, settings.seed
    )
    with scratch_tables(texts.sparkSession, "language-model") as materialize:
        encoded = materialize(
            sharded_texts.mapInArrow(encode_batches, "share long, symbols binary")
        )
        for round_no in range(settings.rounds):
            shards = encoded.where(col("share") % settings.rounds == round_no)
            learning_rate = (
                settings.learning_rate * (1 - round_no / settings.rounds) ** 2
            )
            network = _train_round(
                network, shards, frequencies, learning_rate, settings
            )
    return network


def _train_round(
    network: LogBilinearNetwork,
    shards: DataFrame,
    noise_probs: np.ndarray,
    learning_rate: float,
    settings: Settings,
) -> LogBilinearNetwork:
    def train_shard(shard):
        sequences = unpack(shard.sort_by("symbols")["symbols"], np.uint16)
        seed = settings.seed + shard["share"][0].as_py()
        delta = (
            network.trained_on(
                *sequences, noise_probs, settings.noise_count, learning_rate, seed
            ).flat()
            - network.flat()
        )
        return pa.table(
            {
                "change": to_list_array(
                    np.rint(delta / _QUANTISATION_STEP).astype(np.int64), [len(delta)]
                )
            }
        )

    deltas = shards.groupBy("share").applyInArrow(train_shard, "change array<long>")
    mean_deltas = (
        deltas.select(posexplode("change"))
        .groupBy("pos")
        .agg(F.sum("col") / count("*"))
        .toArrow()
    )
    parameters = network.flat()
    parameters[mean_deltas[0].to_numpy()] += (
        mean_deltas[1].to_numpy() * _QUANTISATION_STEP
    )
    return network.viewing(parameters)
