"""Detect licence notices by aligning text against templates with the patience diff algorithm.

Anchors are words that occur exactly once in both the template and a window of text. The longest subsequence of anchors
in the same order on both sides is matched, and the gaps between them are aligned recursively, since more words become
unique there. Rewrapped lines, comment markers, filled-in names and small edits therefore barely reduce coverage.

The scan runs in a single pass without a shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyfold.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyfold.llm.tables import select_id_and_text
from tallyfold.session import ensure_min_partitions

_WORD_PATTERN = re.compile(r"[^\W_]+")
_MATCHES_TYPE = "array<struct<license: string, category: string, start: long, end: long, coverage: double>>"


class LicenseMatch(NamedTuple):
    license: str
    category: str
    start: int
    end: int
    coverage: float


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return one row per input row, with its ``doc_id`` and licence ``matches`` in text order.

    A match has the ``license``, its ``category``, ``start`` and ``end`` in code points (end exclusive) and the
    ``coverage``: the fraction of the template's words that were aligned. Case and punctuation are ignored. Where
    matches overlap, the highest-scoring alignment is kept, with ties going to the earlier template. Null and empty
    texts have no matches, and each row is scanned independently.
    """
    scanner = LicenseScanner(templates, min_coverage)
    match_type = to_arrow_type(DataType.fromDDL(_MATCHES_TYPE))

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cue_mask = pc.match_substring_regex(
                batch["text"], scanner.cue_pattern, ignore_case=True
            ).to_pylist()
            matches = [
                scanner.matches(text.as_py()) if has_cue else []
                for text, has_cue in zip(batch["text"], cue_mask)
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "matches": pa.array(matches, match_type)}
            )

    return ensure_min_partitions(select_id_and_text(documents)).mapInArrow(
        scan_batches, f"doc_id long, matches {_MATCHES_TYPE}"
    )


def patience_align(left: Sequence[str], right: Sequence[str]) -> list[tuple[int, int]]:
    """Align two word sequences and return the matched position pairs, ascending on both sides."""
    pairs = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        for endpoint, remaining in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                left_range
                and right_range
                and left[left_range[endpoint]] == right[right_range[endpoint]]
            ):
                pairs.append((left_range[endpoint], right_range[endpoint]))
                left_range = left_range[remaining]
                right_range = right_range[remaining]
        left_unique, right_unique = _unique_word_positions(
            left, left_range
        ), _unique_word_positions(right, right_range)
        anchors = longest_increasing_subsequence(
            [
                (pos, right_unique[word])
                for word, pos in left_unique.items()
                if word in right_unique
            ]
        )
        if anchors:
            pairs += anchors
            boundaries = [
                (left_range.start - 1, right_range.start - 1),
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            gaps += [
                (range(i + 1, next_i), range(j + 1, next_j))
                for (i, j), (next_i, next_j) in zip(boundaries, boundaries[1:])
                if next_i > i + 1 and next_j > j + 1
            ]
    return sorted(pairs)


def longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops, backpointers = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        backpointers[pile + 1 : pile + 2] = [(pair, backpointers[pile])]
    subsequence, node = [], backpointers[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


class LicenseScanner:
    """Aligns each template around every occurrence of its cues (trigger words). A match must contain at least one."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._templates = [
            (template, _tokenize(template.text), _tokenize(template.required))
            for template in templates
        ]
        self._min_coverage = min_coverage
        for template, words, required in self._templates:
            if required and words.count(required[0]) != 1:
                raise ValueError(
                    f"the first required word of {template.license} must occur once in its text"
                )
            if not words:
                raise ValueError(f"the text of {template.license} has no words")
        self._cue_numbers = [
            _cue_numbers(words, required, min_coverage)
            for _, words, required in self._templates
        ]
        self._cues = {
            words[i]
            for (_, words, _), cue_indices in zip(self._templates, self._cue_numbers)
            for i in cue_indices
        }
        self.cue_pattern = "|".join(sorted(self._cues)).replace("license", "licen[cs]e")

    def matches(self, text: str) -> list[LicenseMatch]:
        words = _tokenize(text)
        positions_by_cue = defaultdict(list)
        for pos in (pos for pos, word in enumerate(words) if word in self._cues):
            positions_by_cue[words[pos]].append(pos)
        candidates = [
            (*alignment, template)
            for (template, template_words, required), cue_indices in zip(
                self._templates, self._cue_numbers
            )
            for cue_index in cue_indices
            if template_words[cue_index] in positions_by_cue
            for alignment in self._alignments(
                words,
                positions_by_cue[template_words[cue_index]],
                cue_index,
                template_words,
                required,
            )
        ]
        spans = (
            [word.span() for word in _WORD_PATTERN.finditer(text)] if candidates else []
        )
        matched_positions, matches = set(), []
        for _, positions, coverage, template in sorted(
            candidates, key=lambda candidate: -candidate[0]
        ):
            if matched_positions.isdisjoint(positions):
                matched_positions.update(positions)
                matches.append(
                    LicenseMatch(
                        *template[:2],
                        spans[positions[0]][0],
                        spans[positions[-1]][1],
                        coverage,
                    )
                )
        return sorted(matches, key=lambda match: match.start)

    def _alignments(
        self,
        words: list[str],
        cue_positions: list[int],
        cue_index: int,
        template_words: list[str],
        required: list[str],
    ) -> Iterator[tuple[int, list[int], float]]:
        """Yield the score, positions and coverage of each valid alignment around the cue ``template_words[cue_index]``.

        Each window is at most 25% longer than the template and has no more occurrences of the cue than the template
        does, so the total work stays linear.
        """
        words_after_cue = len(template_words) - cue_index - 1
        lag, lead = (
            side.count(template_words[cue_index])
            for side in (template_words[: cue_index + 1], template_words[cue_index:])
        )
        for prev_pos, cue_pos, next_pos in zip(
            [-1] * lag + cue_positions,
            cue_positions,
            cue_positions[lead:] + [len(words)] * lead,
        ):
            start = max(cue_pos - cue_index * 5 // 4, prev_pos + 1)
            window = words[
                start : min(cue_pos + words_after_cue * 5 // 4 + 1, next_pos)
            ]
            window_words = set(window)
            max_coverage = sum(word in window_words for word in template_words) / len(
                template_words
            )
            if max_coverage < self._min_coverage or not window_words.issuperset(
                required
            ):
                continue
            positions = [
                start + pos for _, pos in patience_align(template_words, window)
            ]
            coverage = len(positions) / len(template_words)
            if coverage >= self._min_coverage and {
                words[pos] for pos in positions
            }.issuperset(required):
                unmatched_count = (
                    len(template_words)
                    + positions[-1]
                    - positions[0]
                    + 1
                    - 2 * len(positions)
                )
                yield len(positions) - unmatched_count, positions, coverage


def _cue_numbers(
    words: list[str], required: list[str], min_coverage: float
) -> list[int]:
    """Return the indices of a template's cues: one more word than a match may omit, preferring rare, long words.

    A required word appears in every match, so the first one is used as the only cue, unless it is a number, which
    would match too many texts.
    """
    if required and not required[0].isdigit():
        return [words.index(required[0])]
    max_missing = sum(
        matched_count / len(words) >= min_coverage
        for matched_count in range(len(words))
    )
    return sorted(
        range(len(words)), key=lambda i: (words.count(words[i]), -len(words[i]))
    )[: max_missing + 1]


def _tokenize(text: str) -> list[str]:
    """Split text into lower-case alphanumeric tokens, normalising "licence" to "license"."""
    return (
        " ".join(_WORD_PATTERN.findall(text))
        .lower()
        .replace("licence", "license")
        .split()
    )


def _unique_word_positions(words: Sequence[str], positions: range) -> dict[str, int]:
    counts = Counter(words[pos] for pos in positions)
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}
