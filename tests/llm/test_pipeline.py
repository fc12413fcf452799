import pytest

import corpus_pipeline
from tallyfold.llm import tables
from tallyfold.sources import files
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows

BENCHMARK_ITEM = generate_text(50, 30)
# Fake credential for testing.
TOKEN_ASSIGNMENT = f'token = "{"0a" * 20}"'
SYNTHETIC_DOCS = [
    *((doc_id, generate_text(doc_id, 150)) for doc_id in range(100, 120)),
    (200, " | ".join(generate_text(200, 150).split())),
    (201, generate_text(100, 150)),
    (202, replace_random_words(generate_text(101, 150), 0, 1)),
    (203, f"{generate_text(203, 70)} {BENCHMARK_ITEM} {generate_text(204, 70)}"),
    (204, f"{generate_text(205, 150)} {TOKEN_ASSIGNMENT}"),
]


def write_input_folder(spark, folder, rows) -> str:
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    make_df(
        spark, "item_id long, text string", (1, BENCHMARK_ITEM), (2, None)
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_affects_only_target_rows_and_preserves_clean_documents(
    spark, tmp_path
):
    folder = write_input_folder(spark, tmp_path, SYNTHETIC_DOCS + edge_case_rows())
    docs_df, affected_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = files.materialize_parquet(
            stage(spark, docs_df, folder), f"{folder}/{name}"
        )
        assert output_df.dtypes == docs_df.dtypes
        affected_ids.append(
            sorted(
                row.doc_id
                for row in docs_df.exceptAll(output_df)
                .where("doc_id BETWEEN 100 AND 300")
                .collect()
            )
        )
        docs_df = output_df
    assert affected_ids == [[200], [201, 202], [203], [204]]
    redacted_text = f'{generate_text(205, 150)} [REDACTED]"'
    assert collect_sorted_rows(docs_df.where("doc_id = 204"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    packed_df = corpus_pipeline.run(spark, folder)
    assert collect_sorted_rows(
        packed_df.where("token_start = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, [])).count() == 0
    )


@pytest.mark.parametrize("limit", [0, tables.BROADCAST_KEYS])
def test_key_filter_returns_same_rows_with_broadcast_and_shuffle_joins(
    odd_documents, monkeypatch, limit
):
    monkeypatch.setattr(tables, "BROADCAST_KEYS", limit)
    selected_df = odd_documents.where("doc_id = 4 OR text IS NULL")
    keys_df = selected_df.select("doc_id", tables.text_hash())
    assert collect_sorted_rows(
        tables.filter_by_document_keys(odd_documents, keys_df, "semi")
    ) == collect_sorted_rows(selected_df)
    assert collect_sorted_rows(
        tables.filter_by_document_keys(odd_documents, keys_df, "anti")
    ) == collect_sorted_rows(odd_documents.exceptAll(selected_df))
