"""All credentials and hosts in this module are fake test data."""

import random
import re
from hashlib import sha256

import pytest

from tallyfold.llm import queries
from tallyfold.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import create_documents_df, sort_rows, edge_case_rows
from tests.support import collect_sorted_rows

ACCESS_ID = "AKIA" + "MADEUPFORTESTS00"
HIGH_ENTROPY_TOKEN = "madeUp0ForTests/OnlyNotAKey9aB3cD5eF7gH1"
STRONG_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
LINKING_CASES = {
    f"id {ACCESS_ID} with {HIGH_ENTROPY_TOKEN}": [
        ("access", ACCESS_ID),
        ("random", HIGH_ENTROPY_TOKEN),
    ],
    f"only {HIGH_ENTROPY_TOKEN} here": [],
    f"{ACCESS_ID}\n\n{HIGH_ENTROPY_TOKEN}": [("access", ACCESS_ID)],
    f"{ACCESS_ID}{' ' * 200}{HIGH_ENTROPY_TOKEN}": [
        ("access", ACCESS_ID),
        ("random", HIGH_ENTROPY_TOKEN),
    ],
    f"{ACCESS_ID}{' ' * 201}{HIGH_ENTROPY_TOKEN}": [("access", ACCESS_ID)],
    "😀 user: ada\npwd: n0t-re@l": [
        ("account", "user: ada"),
        ("passphrase", "pwd: n0t-re@l"),
    ],
    "[one]\nuser: ada\n[two]\npwd: n0t-re@l": [],
    "user=ada host=db.example.org https://example.org": [],
    "pwd=first pass=second": [],
    "Server=db.example.org;Pwd=abcd;": [
        ("host", "Server=db.example.org"),
        ("passphrase", "Pwd=abcd"),
    ],
    "db://ada:pw@db.example.org:5432/x y": [
        ("url_login", "ada:pw"),
        ("url", "db.example.org:5432/x"),
    ],
    f"see https://example.org/watch?v={HIGH_ENTROPY_TOKEN}": [],
    "192.0.2.1:22 token=abcdef": [
        ("address", "192.0.2.1:22"),
        ("assign", "token=abcdef"),
    ],
}


def brute_force_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(STRONG_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    digest = sha256(
        ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans).encode()
    ).hexdigest()
    return (
        doc_id,
        *(sum(span[1] == rule_index for span in spans) for rule_index in range(3)),
        digest,
    )


def test_strong_spans_match_brute_force(spark, tmp_path, stored_texts):
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "é",
        "abc",
        "AKIA",
        "0A" * 4,
    ]
    rng = random.Random(0)
    fuzz_rows = [
        (10_000 + n, "".join(rng.choices([*fragments, "0123456789ab", "token="], k=60)))
        for n in range(300)
    ]
    rows = [
        *stored_texts,
        *edge_case_rows(),
        *fuzz_rows,
        fuzz_rows[0],
        (None, fuzz_rows[1][1]),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.secret_scan(spark, str(tmp_path))
    assert collect_sorted_rows(result.drop("spans")) == sort_rows(
        brute_force_scan(*row) for row in rows
    )


def test_weak_matches_require_nearby_complementary_match(spark):
    texts = list(LINKING_CASES)
    for doc_id, spans in find_secrets(
        create_documents_df(spark, enumerate(texts))
    ).collect():
        assert [
            (kind, texts[doc_id][start:end]) for kind, start, end in spans
        ] == LINKING_CASES[texts[doc_id]]


def test_finds_all_spans_in_long_credential_list(spark):
    (row,) = find_secrets(
        create_documents_df(spark, [(1, "user=ada pwd=abcd\n" * 5_000)])
    ).collect()
    assert len(row.spans) == 10_000 and row.spans[-1] == (
        "passphrase",
        18 * 5_000 - 9,
        18 * 5_000 - 1,
    )


def test_redaction_masks_overlapping_spans_once_and_keeps_every_row(spark):
    text_with_secrets = f'é token = "{"ab" * 20}" and {ACCESS_ID}'
    rows = [
        (20, text_with_secrets),
        (20, text_with_secrets),
        (20, "clean"),
        (None, f"{ACCESS_ID} end"),
    ]
    masked_rows = [
        (20, 'é ##" and ##'),
        (20, 'é ##" and ##'),
        (20, "clean"),
        (None, "## end"),
    ]
    df = create_documents_df(spark, rows + edge_case_rows())
    result = redact_secrets(df, mask="##", length_column="n_chars")
    assert result.dtypes == df.dtypes and collect_sorted_rows(
        result
    ) == collect_sorted_rows(create_documents_df(spark, masked_rows + edge_case_rows()))


@pytest.mark.parametrize("operator", [find_secrets, redact_secrets])
def test_empty_input_returns_no_rows(no_documents, operator):
    assert operator(no_documents).count() == 0
