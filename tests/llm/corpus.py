"""Synthetic documents for tests."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "chunk shard row row_no text_hash group kept size start end words node count length document new".split()
_SYLLABLES = "an ber con da el for gi han in jo ka lo men nor o pa qui ro sa ten u ver wa xi yo zen".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share no long n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, duplicate rows and ids, boundary ids, unusual whitespace and a long text."""
    shared_text = generate_text(1, 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "ONE"),
        (6, "Ünï  cödé joined\x1cwords 😀 \x00 end"),
        (7, shared_text),
        (7, shared_text),
        (7, generate_text(2, 70)),
        (None, shared_text),
        (None, generate_text(3, 60)),
        (None, None),
        (8, "\n " + shared_text.upper().replace(" ", " \n")),
        (9, f"{generate_text(4, 30)}\n{shared_text}\t{generate_text(5, 30)} "),
        (10, "again " * 300),
        (11, "again " * 14),
        (-(2**63), generate_text(6, 55)),
        (2**63 - 1, generate_text(6, 55)),
        (12, generate_text(7, 60_000)),
    ]


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows, adding partly null metadata and ``CONFLICTING_COLUMNS``."""
    records = [
        (
            doc_id,
            text,
            "en" if index % 7 else None,
            f"src{index % 3}" if index % 5 else None,
            len(text or ""),
        )
        for index, (doc_id, text) in enumerate(rows)
    ]
    df = make_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        *records,
    )
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
