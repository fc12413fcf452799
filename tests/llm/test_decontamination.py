import math
import random
import re
from itertools import product

import pyarrow.parquet as pq
import pytest

from tallyfold.llm import decontamination, queries, simhash
from tallyfold.llm.decontamination import (
    build_contamination_report,
    find_benchmark_items,
    drop_contaminated,
)
from tallyfold.queries.inputs import read_table
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows


def make_benchmark_df(spark, *items):
    return make_df(
        spark,
        "item_id long, text string, words string, item string",
        *((*item, "", "") for item in items),
    )


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def make_edited_copies(items, edits):
    """Build a synthetic document per item and edit, replacing ``n_removed`` consecutive words with ``n_added`` new ones."""
    rng, texts = random.Random(0), []
    for (_, text), (n_removed, n_added) in product(items, edits):
        words = text.split()
        start = rng.randint(0, len(text.split()) - n_removed)
        words[start : start + n_removed] = (
            f"new{len(texts)}x{i}" for i in range(n_added)
        )
        texts.append(
            " ".join(
                [
                    generate_text(500, rng.randrange(90)),
                    *words,
                    generate_text(501, rng.randrange(90)),
                ]
            )
        )
    return list(enumerate(texts))


def brute_force_matches(rows, items, width=5):
    """Return every ``(doc_id, item_id, similarity)`` with similarity >= 0.8, assuming items share no shingles."""

    def get_shingles(text):
        return set(zip(*(text.split()[start:] for start in range(width))))

    doc_shingles, item_shingles = (
        [(key, get_shingles(text)) for key, text in records]
        for records in (rows, items)
    )
    candidates = [
        (doc_id, item_id, len(item_set & doc_set) / len(item_set))
        for doc_id, doc_set in doc_shingles
        for item_id, item_set in item_shingles
    ]
    return [candidate for candidate in candidates if candidate[2] >= 0.8]


def test_fingerprint_is_bitwise_majority(spark):
    rng = random.Random(0)
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(80)]
    windows = [
        (hashes, start, width) for width in range(1, 64, 2) for start in (0, 80 - width)
    ]
    fingerprints_df = simhash.with_fingerprint(
        make_df(
            spark, "hashes array<long>, start int, width int", *windows
        ).repartition(2)
    )
    for start, width, fingerprint in fingerprints_df.collect():
        bit_counts = [
            sum(value >> bit & 1 for value in hashes[start : start + width])
            for bit in range(64)
        ]
        assert fingerprint == to_signed_int64(
            sum((2 * count > width) << bit for bit, count in enumerate(bit_counts))
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_block_keys_match_all_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    fingerprint = 0xF00DFACE12345678
    evenly_spread_flips = [
        [16 * ((first_block + n) % 4) + n for n in range(radius)]
        for first_block in range(4)
    ]
    flips = [*evenly_spread_flips, *(rng.sample(range(64), radius) for _ in range(500))]
    probes = [
        (i, to_signed_int64(fingerprint ^ sum(1 << bit for bit in bits)))
        for i, bits in enumerate(flips)
    ]
    index_df = simhash.explode_index_keys(
        make_df(spark, "fingerprint long", (to_signed_int64(fingerprint),)), radius
    )
    matches_df = simhash.explode_probe_keys(
        make_df(spark, "number int, fingerprint long", *probes)
    ).join(index_df, "block_key")
    assert matches_df.select("number").distinct().count() == len(probes)


@pytest.mark.parametrize("index_rows", [decontamination.MAX_INDEX_ROWS, 20_000])
def test_finds_verbatim_items_of_any_length_at_any_offset(spark, index_rows):
    items = [
        (length, f"item{length} {generate_text(length, length - 1)}")
        for length in (1, 2, 4, 6, 13, 17, 18, 37, 78, 300)
    ]
    rows = [
        (
            100 * length + offset,
            f"{generate_text(1_000 + offset, offset)} {text.upper()}!! {generate_text(2_000, offset % 3)}",
        )
        for length, text in items
        for offset in range(17)
    ]
    clean_rows = [(-i, generate_text(3_000 + i, 200)) for i in range(1, 30)]
    matches_df = find_benchmark_items(
        create_documents_df(spark, rows + clean_rows),
        make_benchmark_df(spark, *items),
        index_rows=index_rows,
    )
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "similarity") == [
        (doc_id, doc_id // 100, 1.0) for doc_id, _ in rows
    ]


def test_broadcast_count_is_independent_of_index_shard_count(spark):
    items = [(i, generate_text(i, 40)) for i in range(9)]

    def count_broadcasts(index_rows):
        matches_df = find_benchmark_items(
            create_documents_df(spark, items),
            make_benchmark_df(spark, *items),
            index_rows=index_rows,
        )
        return (
            matches_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("BroadcastExchange")
        )

    assert (
        count_broadcasts(2_500) == count_broadcasts(decontamination.MAX_INDEX_ROWS) == 2
    )


def test_finds_lightly_edited_items_but_not_rewrites(spark):
    items = [(i, generate_text(i, 40 + i % 20)) for i in range(60)]
    rows = [
        (
            i,
            f"{generate_text(500, i)} {replace_random_words(text, i, 1)} {generate_text(501, 9)}",
        )
        for i, text in items
    ]
    rows += [(100 + i, replace_random_words(text, i, 12)) for i, text in items]
    rows += [(200 + i, " ".join(sorted(text.split()))) for i, text in items]
    matches = collect_sorted_rows(
        find_benchmark_items(
            create_documents_df(spark, rows), make_benchmark_df(spark, *items)
        ),
        "doc_id",
        "item_id",
    )
    assert all(doc_id == item_id for doc_id, item_id in matches) and len(matches) >= 57


@pytest.mark.parametrize("width", [4, 5, 8])
def test_finds_all_edited_copies_meeting_threshold(spark, width):
    items = [(i, generate_text(i, 12 + i)) for i in range(60)]
    rows = make_edited_copies(
        items, [(1, 1), (2, 2), (3, 3), (5, 5), (0, 1), (0, 2), (3, 0)] * 3
    )
    matches_df = find_benchmark_items(
        create_documents_df(spark, rows),
        make_benchmark_df(spark, *items),
        shingle_width=width,
    )
    assert collect_sorted_rows(
        matches_df, "doc_id", "item_id", "similarity"
    ) == brute_force_matches(rows, items, width)


def test_inserted_words_do_not_truncate_match(spark):
    items = [(i, generate_text(i, 25 + i)) for i in range(40)]
    rows = make_edited_copies(items, [(0, 5), (0, 10), (0, 25)] * 3)
    matches_df = find_benchmark_items(
        create_documents_df(spark, rows), make_benchmark_df(spark, *items)
    )
    assert collect_sorted_rows(
        matches_df, "doc_id", "item_id", "similarity"
    ) == brute_force_matches(rows, items)


def test_margin_does_not_shift_reported_offsets(spark):
    rows = [
        (
            offset,
            f"{generate_text(500, offset)} {generate_text(1, 70)} {generate_text(501, 30)}",
        )
        for offset in range(40)
    ]
    matches_df = find_benchmark_items(
        create_documents_df(spark, rows),
        make_benchmark_df(spark, (1, generate_text(1, 70))),
    )
    assert collect_sorted_rows(matches_df, "doc_id", "word_start", "word_end") == [
        (offset, offset, offset + 70) for offset, _ in rows
    ]


def test_downweights_shingles_shared_by_many_items(spark):
    instruction = generate_text(1, 44)
    items = [
        (i, f"{instruction} unique{i} {generate_text(10 + i, 5)}") for i in range(20)
    ]
    docs_df = create_documents_df(
        spark, [(1, f"{instruction} {generate_text(99, 20)}")]
    )
    shared_weight = 40 / (1 + math.log(20))
    matches = find_benchmark_items(
        docs_df, make_benchmark_df(spark, *items), threshold=0.1
    ).collect()
    assert [row.similarity for row in matches] == pytest.approx(
        [shared_weight / (shared_weight + 6)] * 20, abs=1e-5
    )


def test_flags_edge_case_rows_by_their_own_text(spark, odd_documents):
    item_text = " ".join(generate_text(1, 80).split()[20:50])
    benchmark_df = make_benchmark_df(
        spark,
        (1, item_text),
        (1, item_text),
        (None, item_text),
        (2, None),
        (3, ""),
        (4, "?!"),
    )
    report_df = build_contamination_report(odd_documents, benchmark_df)
    assert report_df.count() == len(edge_case_rows())
    assert collect_sorted_rows(
        report_df.where("contaminated"), "doc_id", "n_items"
    ) == [(None, 2), (7, 2), (7, 2), (8, 2), (9, 2)]
    clean_df = drop_contaminated(odd_documents, benchmark_df)
    assert (
        clean_df.columns == odd_documents.columns
        and clean_df.count() == len(edge_case_rows()) - 5
    )


def test_empty_tables(spark, odd_documents, no_documents):
    assert (
        build_contamination_report(
            no_documents, make_benchmark_df(spark, (1, generate_text(1, 20)))
        ).count()
        == 0
    )
    assert drop_contaminated(odd_documents, make_benchmark_df(spark)).count() == len(
        edge_case_rows()
    )


def test_query_flags_contaminated_documents_without_python_udfs(
    spark, medium_folder, stored_texts
):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.upper()), ""])

    items = list(
        map(
            normalize,
            pq.read_table(f"{medium_folder}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in stored_texts
    ]
    report_df = queries.decontamination(spark, medium_folder)
    assert collect_sorted_rows(report_df, "doc_id", "contaminated") == sorted(
        expected
    ) and any(flag for _, flag in expected)
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop",
        report_df._jdf.queryExecution().toString(),
    )


def test_fingerprint_codegen_stays_under_jit_method_size_limit(spark, medium_folder):
    matches_df = find_benchmark_items(
        *(read_table(spark, medium_folder, name) for name in ("documents", "benchmark"))
    )
    matches_df.collect()
    code = spark._jvm.PythonSQLUtils.explainString(
        matches_df._jdf.queryExecution(), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8_000
