import base64
import math
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm import queries, tokenizers
from tallyfold.llm.quality import evaluate_quality, compute_metrics, drop_low_quality
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LATIN_TO_CYRILLIC = str.maketrans(
    "abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопярстувшжыз"
)


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], tokenizers.BYTE_PAIR_FILE).read_bytes()


@pytest.fixture(scope="module")
def encode_plainly(rank_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    reference_encoding = tiktoken.Encoding(
        "plain",
        pat_str=tokenizers.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return reference_encoding.encode_ordinary


@pytest.fixture(scope="module")
def encoder(rank_file):
    return tokenizers.BytePairEncoder(rank_file)


def compute_expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text(" \n\t\0x's1é.  　я語\x1c\x85", max_size=14), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, encode_plainly, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(encode_plainly, texts))
    assert encoder.count(pa.array(texts)).tolist() == [
        len(encode_plainly(text)) for text in texts
    ]


def test_base_metrics_match_brute_force(spark, stored_texts):
    rows = [
        *stored_texts,
        *edge_case_rows(),
        (-1, "a\n \n \na\r\na\n<#>"),
        (-2, "a b c " * 10 + generate_text(0, 30)),
    ]
    assert collect_sorted_rows(
        evaluate_quality(create_documents_df(spark, rows)), *BASE_COLUMNS
    ) == sort_rows(compute_expected_metrics(*row) for row in rows)


def test_fertility_metrics_match_reference_tokenizers(spark, encode_plainly):
    texts = ["the cat and the dog and the bird", "слово 𐍈𐍈 ещё\x07 a", "12 34", ""]
    sp_model = sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{tokenizers.SENTENCE_PIECE_FILE}"
    )
    metrics = (
        compute_metrics(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.script for row in metrics] == ["Latin", "Cyrillic", "None", "None"]
    for text, row in zip(texts[:-1], metrics):
        token_ids = encode_plainly(text)
        n_equal_pairs = sum(
            count * (count - 1) for count in Counter(token_ids).values()
        )
        fallback_bytes = bytes(
            int(sp_model.id_to_piece(piece_id)[1:-1], 16)
            for piece_id in sp_model.encode(text)
            if sp_model.is_byte(piece_id)
        )
        assert row.chars_per_token == len(text) / len(token_ids)
        assert row.token_entropy == pytest.approx(
            -math.log2(
                (n_equal_pairs + 1) / (len(token_ids) * (len(token_ids) - 1) + 1)
            )
        )
        assert row.fallback_share == len(fallback_bytes.decode()) / row.word_chars
    assert metrics[1].fallback_share > 0 and metrics[-1][-4:] == (0, 0, 0, 0)


def test_each_rule_rejects_its_target_text_using_per_script_thresholds(spark):
    # Synthetic, deliberately corrupted text.
    rng = random.Random(0)
    words = generate_text(99, 120).split()
    bad_text_by_rule = {
        "fallback_share": " ".join(
            word + chr(rng.randrange(0x10330, 0x10340)) for word in words
        ),
        "chars_per_token": " ".join(
            "".join(rng.choices("qXzKvJwQ79", k=6)) for _ in words
        ),
        "no_letters": " ".join(map(str, rng.sample(range(10**6), 100))),
        "token_entropy": " | ".join(word + word for word in words),
    }
    clean_texts = [generate_text(seed, 60 + 20 * seed) for seed in range(40)]
    clean_texts += [text.translate(LATIN_TO_CYRILLIC) for text in clean_texts[:15]]
    results = collect_sorted_rows(
        evaluate_quality(
            create_documents_df(
                spark, enumerate([*bad_text_by_rule.values(), *clean_texts])
            )
        ),
        "doc_id",
        "rule",
    )
    assert [rule for _, rule in results] == [
        *bad_text_by_rule,
        *[None] * len(clean_texts),
    ]


def test_query_agrees_with_held_out_labels(spark, medium_folder):
    labels_df = spark.read.parquet(f"{medium_folder}/labels.parquet")
    evaluated_df = (
        queries.quality_rules(spark, medium_folder)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rate_by_label = dict(
        evaluated_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.1


def test_filter_preserves_columns_and_evaluates_rows_by_text(spark, odd_documents):
    filtered_df = drop_low_quality(odd_documents)
    assert filtered_df.columns == odd_documents.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        evaluate_quality(odd_documents).where("kept"), "doc_id"
    )
    assert (
        filtered_df.where("doc_id IS NULL").count() == 2
        and filtered_df.where("doc_id = 12").count() == 1
    )


def test_empty_table_and_blank_documents(spark, no_documents):
    assert drop_low_quality(no_documents).count() == 0
    assert (
        collect_sorted_rows(
            evaluate_quality(
                create_documents_df(spark, [(1, None), (2, " ")]), language=None
            ),
            "kept",
        )
        == [(False,)] * 2
    )
