import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm import queries, queries_sql
from tallyfold.llm.components import find_connected_components
from tallyfold.llm.jaccard_join import (
    _log_document_frequency,
    link_similar_documents,
    drop_near_duplicates,
)
from tallyfold.llm.prefix_join import PrefixIndex
from tallyfold.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    sort_hashes,
    hash_words,
)
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    replace_random_words,
    sort_rows,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_table, make_df, collect_sorted_rows, run_sql

COLUMNS = "doc_id", "n_shingles", "component_id", "n_links"


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def brute_force_components(rows, width=5, percent=80):
    tokenized_docs = [split_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {""}
        for words in tokenized_docs
    ]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], percent):
            degrees[a] += 1
            degrees[b] += 1
            merged = components[a] | components[b]
            for member in merged if components[a] is not components[b] else ():
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            degrees,
        )
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 30), (3, 100)])
def test_edge_case_rows_match_brute_force(odd_documents, width, percent):
    assert collect_sorted_rows(
        link_similar_documents(odd_documents, width, percent), *COLUMNS
    ) == brute_force_components(edge_case_rows(), width, percent)


def test_query_matches_brute_force_and_sql(spark, medium_folder, stored_texts):
    result_df = queries.jaccard_join(spark, medium_folder)
    assert collect_sorted_rows(result_df) == brute_force_components(stored_texts)
    assert_same_table(
        result_df.toArrow(), run_sql(medium_folder, queries_sql.NEAR_DUPLICATE_GROUPS)
    )


def test_finds_all_links_in_large_groups_split_across_tiles(spark):
    base_text = generate_text(10, 100)
    long_doc_words = generate_text(11, 400).split()
    texts = [replace_random_words(base_text, seed, seed % 4) for seed in range(240)]
    texts += [
        " ".join(long_doc_words[start : start + 100]) for start in range(0, 300, 8)
    ]
    texts += [
        f"{generate_text(12, 80)} {generate_text(100 + n_extra, n_extra)}"
        for n_extra in range(1, 40)
    ]
    rows = list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    result_df = link_similar_documents(
        create_documents_df(spark, rows), chunk_bytes=10_000, block_shingles=4_000
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == brute_force_components(rows)


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(13, 15).split()
    rows = [
        (1, " ".join(words[:12])),
        (2, " ".join(words[:14])),
        (3, " ".join(words[3:15])),
    ]
    assert collect_sorted_rows(
        link_similar_documents(create_documents_df(spark, rows)),
        "doc_id",
        "component_id",
    ) == [(1, 1), (2, 1), (3, 3)]


def test_deduplication_keeps_one_row_per_component_with_all_columns(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    expected_ids = [None, None, -(2**63), 1, 2, 3, 4, 6, 7, 7, 9, 10, 12]
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]
    assert deduplicated_df.where("doc_id = 7").select("text").distinct().count() == 2


def test_empty_table_returns_no_rows(no_documents):
    assert drop_near_duplicates(no_documents).count() == 0


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 24), min_size=1), min_size=2, max_size=12),
    st.integers(1, 100),
)
def test_prefix_index_filters_have_no_false_negatives(token_sets, percent):
    shared_tokens = [
        sorted(
            token
            for token in token_set
            if sum(token in other for other in token_sets) > 1
        )
        for token_set in token_sets
    ]
    tokens = np.array(
        [token for doc_tokens in shared_tokens for token in doc_tokens], np.int64
    )
    index = PrefixIndex(
        tokens,
        lengths_to_offsets(list(map(len, shared_tokens))),
        np.array(list(map(len, token_sets))),
        percent,
    )
    for probe in range(1, len(token_sets)):
        expected = [
            candidate
            for candidate in range(probe)
            if meets_jaccard_threshold(
                token_sets[probe], token_sets[candidate], percent
            )
        ]
        assert index.partners(probe, probe).tolist() == expected


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, spoke) for spoke in range(1_000, 1_300)),
        (7_000, 7_000),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1_000) for node in [*range(1_001, 1_300), 5_000]
    ]
    assert (
        collect_sorted_rows(
            find_connected_components(make_df(spark, "a long, b long", *edges))
        )
        == expected
    )


@given(
    st.lists(
        st.integers(0, 40)
        | st.integers(2**64 - 40, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_hash_sort_is_stable_even_when_only_low_bits_differ(values):
    hashes, order = sort_hashes(np.array(values, np.uint64))
    assert list(zip(hashes.tolist(), order.tolist())) == sorted(
        zip(values, range(len(values)))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*"aé\0\x08\x0e \t\v\r", "a" * 8, "b" * 8])).map(
            "".join
        )
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    column = pa.array(
        [*texts, f"a a\0 {'a' * 8}{'b' * 8} {'b' * 8}{'a' * 8} {'a' * 8} {'a' * 9}"],
        pa.string(),
    )
    (hashes, counts), tokenized = hash_words(column), TokenizedTexts.of(column)
    assert counts.tolist() == tokenized.counts.tolist()
    assert (
        len(set(zip(hashes, tokenized.codes, strict=True)))
        == len(set(hashes))
        == len(tokenized.vocabulary)
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 7, 2**31, 2**32 - 1]), st.integers(1, 9)))
)
def test_log_document_frequency_sums_counts_per_key(entries):
    totals = [
        sum(count for other_key, count in entries if other_key == key)
        for key, _ in entries
    ]
    log_frequencies = _log_document_frequency(
        *np.array(entries, np.uint32).reshape(-1, 2).T
    )
    assert log_frequencies.tolist() == [total.bit_length() - 1 for total in totals]
