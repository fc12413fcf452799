from hashlib import sha256

import numpy as np
import pytest

from tallyfold.llm import queries, queries_sql, substring_dedup
from tallyfold.llm.substring_dedup import count_min_estimates, remove_repeated_windows
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_table, collect_sorted_rows, run_sql


def brute_force_dedup(rows, width):
    """Yield the document ID, word count, removed word count and remaining words for each row."""
    min_doc_id_by_window = {}
    for doc_id, text in rows:
        words = split_words(text) if doc_id is not None else []
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            min_doc_id_by_window[window] = min(
                min_doc_id_by_window.get(window, doc_id), doc_id
            )
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[tuple(words[start : start + width])] < doc_id
            ):
                removed_positions.update(range(start, start + width))
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def collect_dedup_results(result):
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result.collect()
    )


@pytest.mark.parametrize(
    ("width", "chunk_bytes"), [(13, 2**20), (13, 8_000), (1, 2**20), (4, 2**20)]
)
def test_edge_case_rows_match_brute_force(odd_documents, width, chunk_bytes):
    result = remove_repeated_windows(odd_documents, width, chunk_bytes)
    assert collect_dedup_results(result) == sort_rows(
        brute_force_dedup(edge_case_rows(), width)
    )


def test_query_matches_brute_force_and_sql(spark, medium_folder, stored_texts):
    expected = [
        (*row[:3], sha256(" ".join(row[3]).encode()).hexdigest())
        for row in brute_force_dedup(stored_texts, 13)
    ]
    result = queries.substring_dedup(spark, medium_folder)
    assert collect_sorted_rows(result) == sort_rows(expected)
    assert_same_table(
        result.toArrow(), run_sql(medium_folder, queries_sql.WORDS_LEFT_AFTER_DEDUP)
    )


def test_duplicate_passage_is_kept_only_in_lowest_id_document(spark):
    passage = generate_text(0, 20)
    rows = [
        (doc_id, f"before{doc_id}\n\n{passage} after{doc_id}\tend")
        for doc_id in range(500, 0, -1)
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_windows(
            create_documents_df(spark, rows), chunk_bytes=4_000
        ).collect()
    }
    assert result[1].text == rows[-1][1] and result[1].removed == []
    assert result[2].text == "before2\n\nafter2\tend" and result[2].removed == [(1, 21)]
    assert sum(row.n_removed for row in result.values()) == 499 * 20


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_windows(no_documents).count() == 0


def test_all_three_passes_reuse_one_document_shuffle(spark, medium_folder):
    result = queries.substring_dedup(spark, medium_folder)
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    hashes = np.random.default_rng(0).integers(0, 2**32, 50_000, np.uint32)
    hashes = np.concatenate([hashes, hashes[:5_000]])
    _, inverse, exact_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    estimates = count_min_estimates(hashes, np.ones(len(hashes), np.uint8))
    assert (estimates >= exact_counts[inverse]).all()
    assert 0 < (estimates > exact_counts[inverse]).mean() < 0.04


def test_partial_fingerprint_collision_is_not_a_duplicate():
    high, low = np.array([[5, 5, 5, 5], [1, 2, 1, 2]], np.uint64)
    assert substring_dedup._has_earlier_occurrence(
        high, low, np.array([4, 1, 3, 2])
    ).tolist() == [True, False, False, True]
