import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tallyfold.llm import queries, tokenizers
from tallyfold.llm.packing import pack_best_fit, pack_documents, build_packed_sequences
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows


def validate_and_get_bins(placements_df, capacity, per_source=1):
    bins = defaultdict(list)
    for chunk in placements_df.orderBy("bin_offset").collect():
        assert (
            chunk.bin_offset
            == sum(other.n_tokens for other in bins[chunk.bin_id])
            <= capacity - chunk.n_tokens
        )
        bins[chunk.bin_id].append(chunk)
    for chunks in bins.values():
        for column, limit in (("source", per_source), ("cluster", 1)):
            assert (
                max(
                    Counter(
                        c[column] for c in chunks if c[column] is not None
                    ).values(),
                    default=0,
                )
                <= limit
            )
    return bins


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.integers(-1, 2), st.integers(-1, 5)),
        min_size=1,
    ),
    st.integers(1, 2),
)
def test_assigns_each_chunk_to_best_fit_compatible_bin(chunks, per_source):
    bins, expected = [], []
    for length, source, cluster in chunks:
        candidates = [
            (-sum(other[0] for other in bin_chunks), bin_id)
            for bin_id, bin_chunks in enumerate([*bins, []])
            if sum(other[0] for other in bin_chunks) + length <= 10
            and sum(other[1] == source >= 0 for other in bin_chunks) < per_source
            and not any(other[2] == cluster >= 0 for other in bin_chunks)
        ]
        negated_load, bin_id = min(candidates)
        bins[bin_id:] = bins[bin_id:] or [[]]
        bins[bin_id].append((length, source, cluster))
        expected.append((bin_id, -negated_load))
    assert pack_best_fit(*zip(*chunks), 10, per_source) == expected


def test_sequences_contain_each_token_of_edge_case_rows_exactly_once(odd_documents):
    placements_df = pack_documents(odd_documents, capacity=256, shard_pieces=100)
    sequences = {
        row.bin_id: row
        for row in build_packed_sequences(odd_documents, placements_df).collect()
    }
    unpacked = Counter()
    for bin_id, chunks in validate_and_get_bins(placements_df, 256).items():
        assert sequences[bin_id].offsets == [chunk.bin_offset for chunk in chunks]
        for chunk in chunks:
            token_ids = sequences[bin_id].token_ids[chunk.bin_offset :][
                : chunk.n_tokens
            ]
            unpacked[chunk.doc_id, chunk.token_start, tuple(token_ids)] += 1

    encoder = tokenizers.BytePairEncoder(
        Path(os.environ["TOKENIZER_DIR"], tokenizers.BYTE_PAIR_FILE).read_bytes()
    )
    expected = Counter()
    for doc_id, text in edge_case_rows():
        token_ids = [
            *encoder.encode(pa.array([text or ""]))[0].tolist(),
            encoder.free_id,
        ]
        expected.update(
            (doc_id, start, tuple(token_ids[start : start + 256]))
            for start in range(0, len(token_ids), 256)
        )
    assert unpacked == expected


@pytest.mark.parametrize("per_source", [1, 3])
def test_enforces_source_and_cluster_limits_on_skewed_data_regardless_of_partitioning(
    spark, per_source
):
    docs_df = create_documents_df(
        spark, [(i, generate_text(i, 5 + i % 60)) for i in range(600)]
    ).withColumns(
        {
            "source": expr("if(doc_id % 3 = 0, 0, doc_id % 17)"),
            "group": expr("if(doc_id < 200, 0, doc_id div 2)"),
        }
    )
    settings = {
        "capacity": 200,
        "cluster": "group",
        "per_source": per_source,
        "shard_pieces": 200,
    }
    placements_df = pack_documents(docs_df, **settings)
    assert (
        sum(map(len, validate_and_get_bins(placements_df, 200, per_source).values()))
        == 600
    )
    assert collect_sorted_rows(placements_df) == collect_sorted_rows(
        pack_documents(docs_df.repartition(5), **settings)
    )


def test_query_achieves_high_bin_utilization(spark, medium_folder, stored_texts):
    bins = validate_and_get_bins(queries.best_fit_packing(spark, medium_folder), 2_048)
    chunks = [chunk for bin_chunks in bins.values() for chunk in bin_chunks]
    assert {chunk.doc_id for chunk in chunks} == {doc_id for doc_id, _ in stored_texts}
    assert sum(chunk.n_tokens for chunk in chunks) > 0.98 * 2_048 * len(bins)


def test_query_packs_near_duplicates_into_separate_bins(spark, tmp_path):
    text = generate_text(1, 120)
    null_id_text = generate_text(2, 120)
    rows = [
        (1, text),
        (1, text),
        (2, text.title()),
        (3, text.replace(" ", "\n")),
        (4, replace_random_words(text, 0, 1)),
    ]
    rows += [
        (None, null_id_text),
        (None, null_id_text.title()),
        (5, generate_text(3, 20)),
        (5, generate_text(4, 20)),
        (6, None),
        (7, ""),
    ]
    create_documents_df(spark, rows).withColumn(
        "source", expr("string(NULL)")
    ).write.parquet(f"{tmp_path}/documents.parquet")
    bins = validate_and_get_bins(
        queries.best_fit_packing(spark, str(tmp_path)), 2_048
    ).values()
    assert Counter(
        chunk.doc_id for bin_chunks in bins for chunk in bin_chunks
    ) == Counter(doc_id for doc_id, _ in rows)
    for duplicate_ids in ({1, 2, 3, 4}, {None}, {6, 7}):
        assert all(
            sum(chunk.doc_id in duplicate_ids for chunk in bin_chunks) <= 1
            for bin_chunks in bins
        )
    assert (
        len(bins)
        == len({chunk.cluster for bin_chunks in bins for chunk in bin_chunks})
        == 5
    )


def test_empty_table_returns_no_rows(no_documents):
    assert (
        build_packed_sequences(
            no_documents, pack_documents(no_documents, source=None)
        ).count()
        == 0
    )


@pytest.mark.parametrize("remembered_bytes", [0, tokenizers.REMEMBERED_BYTES])
def test_batch_encoding_matches_per_text_encoding_and_caches_merges(
    monkeypatch, remembered_bytes
):
    monkeypatch.setattr(tokenizers, "REMEMBERED_BYTES", remembered_bytes)
    encoder = tokenizers.BytePairEncoder(
        Path(os.environ["TOKENIZER_DIR"], tokenizers.BYTE_PAIR_FILE).read_bytes()
    )
    # Synthetic, deliberately garbled texts.
    fragments = [
        " ",
        " ",
        " x",
        "\0",
        "\n",
        "a",
        "the",
        "'s",
        "7",
        "!",
        "é",
        "\u00a0",
        "\u3000",
    ]
    rng = random.Random(0)
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(200)
        ]
        expected = list(map(encoder._encoding.encode_ordinary, texts))
        assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))
        assert encoder.encode(pa.array(texts))[0].tolist() == [
            token for tokens in expected for token in tokens
        ]
    cache_misses, original_merge = [], encoder._merged
    monkeypatch.setattr(
        encoder,
        "_merged",
        lambda pieces: cache_misses.extend(pieces) or original_merge(pieces),
    )
    assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))
    assert bool(cache_misses) != bool(remembered_bytes)
