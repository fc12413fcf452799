"""Detect credentials, including those whose parts look harmless in isolation, using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. *Strong* matches are always reported. A
*weak* match, such as a user name, a URL or a random-looking word, is reported only if an interval join finds a
complementary part nearby in the same scope: a secret needs an identifier or an endpoint, and those need a secret.
Blank lines, ``[section]`` headings, ``---`` rules and code fences end a scope.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    length,
    sort_array,
    struct,
)

from tallyfold.functions.sql import array_of, evaluate_once, literal, value_at
from tallyfold.llm.tables import (
    select_id_and_text,
    filter_by_document_keys,
    ensure_parallelism,
    text_hash,
)
from tallyfold.session import checkpoint


class SecretPattern(NamedTuple):
    """Regex rule for a credential part or scope boundary.

    A match is valid if its ``value`` group has at least ``min_length`` characters. Spans exclude the ``lead`` group.
    """

    name: str
    role: str
    pattern: str
    strong: bool = False
    value: int = 0
    min_length: int = 0
    lead: int | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*+(?::[0-9]{1,5})?"
_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

# Patterns for each credential part. Spans with the same start offset are reported in this order.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        value=2,
        min_length=6,
    ),
    SecretPattern("access", "identifier", r"AKIA[A-Z0-9]{16,}", strong=True),
    SecretPattern("hex", "secret", r"[0-9a-f]{24,}", strong=True),
    SecretPattern(
        "passphrase",
        "secret",
        rf"""(?i)(?<![a-z])(?:pwd|pass(?:word|wd|phrase)?|key|auth){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}+""",
    ),
    SecretPattern(
        "random",
        "secret",
        rf"(?<!{_KEY_CHAR_PATTERN}|\.)(?={_KEY_CHAR_PATTERN}{{20}})"
        + "".join(
            rf"(?={_KEY_CHAR_PATTERN}*?[{char_range}])"
            for char_range in ("0-9", "a-z", "A-Z")
        )
        + rf"[A-Za-z0-9]{_KEY_CHAR_PATTERN}++=?=?",
    ),
    SecretPattern("url_login", "secret", r"(://)[^\s:/@]*+:[^\s/@]++(?=@)", lead=1),
    SecretPattern(
        "account",
        "identifier",
        rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|login|uid|(?:client|account|app|key)_?s?id){_ASSIGNMENT_PATTERN}[A-Za-z0-9@._-]++",
    ),
    SecretPattern(
        "url",
        "endpoint",
        rf"""(://(?:[^\s/@]*+@)?){_HOST_PATTERN}(?:[/?][^\s"'<>]*+)?""",
        lead=1,
    ),
    SecretPattern(
        "host",
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_HOST_PATTERN}(?!://)",
    ),
    SecretPattern(
        "address", "endpoint", r"(?<![0-9./@])(?:[0-9]{1,3}\.){3}[0-9]{1,3}:[0-9]{1,5}"
    ),
    SecretPattern("break", "break", r"\n[\x20\t\r]*+(?:\n|\[[^\]\n]*+\]|---|```)"),
)
_EMPTY_SPANS_EXPR = (
    "cast(array() AS array<struct<kind: string, start: bigint, end: bigint>>)"
)


def find_secrets(documents: DataFrame, reach: int = 200) -> DataFrame:
    """Return each input row's ``doc_id`` and ``spans``, a list of ``kind``, ``start`` and ``end`` in text order.

    Offsets are zero-based code point positions with exclusive ends. Matches of the same kind never overlap; matches of
    different kinds may. Parts are linked if they are at most ``reach`` characters apart. Null and empty texts have no
    spans, and rows with null or duplicate ids are each scanned using their own text.
    """
    matches_by_row = (
        _find_reportable_matches(documents, reach)
        .groupBy("row")
        .agg(sort_array(collect_list(struct("start", "kind_no", "end"))).alias("parts"))
    )
    kind_expr = value_at([kind.name for kind in SECRET_PATTERNS], "part.kind_no")
    spans_expr = f"transform(parts, part -> struct({kind_expr} AS kind, part.start AS start, part.end AS end))"
    row_keys = select_id_and_text(documents).select(_row_key().alias("row"))
    return row_keys.join(matches_by_row, "row", "left").selectExpr(
        "row.doc_id", f"coalesce({spans_expr}, {_EMPTY_SPANS_EXPR}) AS spans"
    )


def redact_secrets(
    documents: DataFrame,
    reach: int = 200,
    mask: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each run of overlapping credential spans with ``mask``, preserving all rows and columns.

    Only documents that contain a secret are joined with their spans and have ``length_column`` updated.
    All others, including null texts, pass through unchanged.
    """
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    redactions = checkpoint(
        _find_reportable_matches(documents, reach)
        .withColumn("clear_from", F.max("end").over(preceding_window))
        .groupBy("row")
        .agg(
            expr(
                "sort_array(collect_list(struct(coalesce(clear_from, 0) AS start, start AS end))"
                " FILTER (WHERE clear_from IS NULL OR clear_from < start)) AS gaps"
            ),
            F.max("end").alias("tail"),
        )
    )
    keys = redactions.select("row.*")
    flagged = filter_by_document_keys(documents, keys, "semi").select(
        _row_key().alias("row"), struct("*").alias("document")
    )
    unmasked_segments = "transform(gaps, gap -> substring(document.text, int(gap.start) + 1, int(gap.end - gap.start)))"
    redacted_text = expr(
        f"array_join(array_append({unmasked_segments}, substring(document.text, int(tail) + 1)), {literal(mask)})"
    )
    redacted = (
        flagged.join(redactions, "row")
        .select(col("document").withField("text", redacted_text).alias("new"))
        .select("new.*")
    )
    if length_column:
        redacted = redacted.withColumn(
            length_column, length("text").cast(documents.schema[length_column].dataType)
        )
    return filter_by_document_keys(documents, keys, "anti").union(redacted)


def _row_key() -> Column:
    return struct(col("doc_id").cast("bigint").alias("doc_id"), text_hash())


def _find_reportable_matches(documents: DataFrame, reach: int) -> DataFrame:
    """Return strong matches, plus weak matches that have a complementary part within ``reach`` characters.

    The interval join is an equi-join on buckets of ``reach`` characters. Each bucket holds a bounded number of
    matches, so the pair count stays linear even for a text that is one long list of credentials.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    matches = checkpoint(_parts(documents))
    weak_matches = matches.where("NOT strong").selectExpr(
        "*",
        f"explode(sequence(greatest(start - {reach}, 0) div {reach}, (end + {reach}) div {reach})) AS stretch",
    )
    complements = matches.selectExpr(
        "row",
        "scope",
        "NOT is_secret AS is_secret",
        "start AS other_start",
        "end AS other_end",
        f"explode(array_distinct(array(start div {reach}, end div {reach}))) AS stretch",
    )
    linked_matches = weak_matches.join(
        complements, ["row", "scope", "is_secret", "stretch"]
    ).where(f"greatest(other_start - end, start - other_end) BETWEEN 0 AND {reach}")
    span_columns = ["row", "kind_no", "start", "end"]
    return (
        matches.where("strong")
        .select(span_columns)
        .union(linked_matches.select(span_columns).distinct())
    )


def _parts(documents: DataFrame) -> DataFrame:
    """Return every match with its offsets and scope, for texts that match a strong or secret-role pattern.

    Spark has no function that returns the positions of all matches, so offsets are computed as cumulative sums of the
    lengths of the matches and the text between them.
    """
    prefilter = " OR ".join(
        f"text RLIKE {literal(k.pattern)}"
        for k in SECRET_PATTERNS
        if k.strong or k.role == "secret"
    )
    screened = ensure_parallelism(select_id_and_text(documents)).selectExpr(
        "*", evaluate_once(prefilter, "suspect")
    )
    candidates = (
        screened.where("suspect").select(_row_key().alias("row"), "text").distinct()
    )
    matches_by_kind = candidates.selectExpr(
        "row",
        f"posexplode({array_of(map(_matches, SECRET_PATTERNS))}) AS (kind_no, matches)",
    )
    matches = matches_by_kind.selectExpr(
        "row", "kind_no", "posexplode(matches) AS (match_no, match)"
    ).repartition("row")
    cumulative_window = Window.partitionBy("row", "kind_no").orderBy("match_no")
    spans = matches.withColumn(
        "end", F.sum("match.advance").over(cumulative_window)
    ).selectExpr(
        "row",
        "kind_no",
        "end - match.length AS start",
        "end",
        "match.counts",
        f"{value_at([kind.role for kind in SECRET_PATTERNS], 'kind_no')} AS role",
    )
    scope_id = count_if(col("role") == "break").over(
        Window.partitionBy("row").orderBy("start")
    )
    is_strong = col("kind_no").isin(
        [index for index, kind in enumerate(SECRET_PATTERNS) if kind.strong]
    )
    scoped_spans = spans.withColumns(
        {"scope": scope_id, "strong": is_strong, "is_secret": col("role") == "secret"}
    )
    return scoped_spans.where("counts AND role != 'break'").drop("counts", "role")


def _matches(kind: SecretPattern) -> str:
    """Build SQL for a pattern's matches: each one's end relative to the previous end, span length and validity flag."""

    def build_lengths_expr(array_expr: str) -> str:
        return f"transform({array_expr}, piece -> length(piece))"

    def build_group_lengths_expr(group_index: int) -> str:
        return build_lengths_expr(
            f"regexp_extract_all(text, {literal(kind.pattern)}, {group_index})"
        )

    capture_lengths = (
        build_group_lengths_expr(kind.lead or kind.value)
        if kind.lead or kind.value
        else "array()"
    )
    zipped = f"arrays_zip({build_lengths_expr(f'split(text, {literal(kind.pattern)})')}, {build_group_lengths_expr(0)}, {capture_lengths})"
    span_length = "m.`1` - m.`2`" if kind.lead else "m.`1`"
    is_valid = f"m.`2` >= {kind.min_length}" if kind.value else "true"
    match_struct = f"struct(m.`0` + m.`1` AS advance, {span_length} AS length, {is_valid} AS counts)"
    return f"transform(filter({zipped}, m -> m.`1` IS NOT NULL), m -> {match_struct})"
