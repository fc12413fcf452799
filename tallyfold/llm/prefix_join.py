"""Set-similarity join within a single tile, using the PPJoin+ filters (Xiao et al., 2008)."""

from __future__ import annotations

import numpy as np

from tallyfold.llm.words import lengths_to_offsets, owners, concat_ranges, segment_sums

# Number of pivots used by the suffix filter, equivalent to two levels of binary partitioning.
_PIVOT_COUNT = 3


def prefix_lengths(
    sizes: np.ndarray, shared_counts: np.ndarray, percent: int
) -> np.ndarray:
    """Return the number of shared tokens in each set's prefix. Tokens unique to the set fill the prefix first.

    Two similar sets overlap in at least ``percent`` of either set, so their prefixes must share a token.
    """
    return np.clip(
        shared_counts - _ceil_div(percent * sizes, 100) + 1, 0, shared_counts
    )


class PrefixIndex:
    """Inverted index over the prefixes of token sets, with tokens ordered by ascending frequency.

    ``tokens`` may omit tokens that occur in only one set; ``sizes`` holds the full set sizes.
    """

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, percent: int
    ):
        vocabulary, self._ranks = np.unique(tokens, return_inverse=True)
        self._starts = offsets[:-1]
        self._ends = offsets[1:]
        self._sizes = sizes
        self._percent = percent
        self._owners = owners(np.diff(offsets)).astype(np.int64)
        self._marks = np.zeros(len(vocabulary), bool)
        self._by_set = self._owners * len(vocabulary) + self._ranks
        self._prefix_ends = self._starts + prefix_lengths(
            sizes, np.diff(offsets), percent
        )
        postings = concat_ranges(self._starts, self._prefix_ends - self._starts)
        self._postings = postings[np.argsort(self._ranks[postings], kind="stable")]
        self._by_token = (
            self._ranks[self._postings] * len(sizes) + self._owners[self._postings]
        )

    def partners(self, probe: int, id_limit: int) -> np.ndarray:
        """Return the ids below ``id_limit`` of sets similar to ``probe``. Each candidate is verified at most once."""
        candidates, prefix_overlap, probe_pos, candidate_pos = self._join_prefixes(
            probe, id_limit
        )
        probe_size = self._sizes[probe]
        sizes = self._sizes[candidates]
        ends = self._ends[candidates]
        overlap_needed = (
            _ceil_div(self._percent * (probe_size + sizes), 100 + self._percent)
            - prefix_overlap
        )

        length_filter = 100 * np.minimum(
            probe_size, sizes
        ) >= self._percent * np.maximum(probe_size, sizes)
        positional_filter = (
            np.minimum(self._ends[probe] - probe_pos, ends - candidate_pos)
            >= overlap_needed
        )
        active = np.flatnonzero(length_filter & positional_filter)
        active = active[
            self._suffix_bound(
                probe, candidates[active], probe_pos[active], candidate_pos[active]
            )
            >= overlap_needed[active]
        ]
        return candidates[
            active[
                self._overlaps(probe, candidate_pos[active], ends[active])
                >= overlap_needed[active]
            ]
        ]

    def _join_prefixes(self, probe: int, id_limit: int) -> tuple[np.ndarray, ...]:
        """Find candidate sets that share prefix tokens with the probe.

        Returns their ids, their prefix overlap counts, and the probe and candidate positions after the last match.
        """
        probe_prefix = np.arange(self._starts[probe], self._prefix_ends[probe])
        posting_keys = self._ranks[probe_prefix] * len(self._sizes)
        posting_starts, posting_ends = self._by_token.searchsorted(
            [posting_keys, posting_keys + id_limit]
        )
        postings = self._postings[
            concat_ranges(posting_starts, posting_ends - posting_starts)
        ]
        set_ids = self._owners[postings]
        last_match_pos = np.zeros(id_limit, np.int64)
        np.maximum.at(last_match_pos, set_ids, postings)
        prefix_overlap = np.bincount(set_ids)
        candidates = np.flatnonzero(prefix_overlap)
        probe_pos = self._starts[probe] + self._ranks[probe_prefix].searchsorted(
            self._ranks[last_match_pos[candidates]]
        )
        return (
            candidates,
            prefix_overlap[candidates],
            probe_pos + 1,
            last_match_pos[candidates] + 1,
        )

    def _suffix_bound(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on each candidate's suffix overlap with the probe.

        Both suffixes are split at the same pivot tokens; each pair of segments overlaps by at most the shorter length.
        """
        suffix = np.arange(self._prefix_ends[probe], self._ends[probe])
        step = len(suffix) // (_PIVOT_COUNT + 1) + 1
        upper_bound = np.zeros(len(candidates), np.int64)
        for pivot in suffix[step::step]:
            split_pos = self._by_set.searchsorted(
                candidates * len(self._marks) + self._ranks[pivot]
            )
            upper_bound += np.minimum(pivot - probe_pos, split_pos - candidate_pos)
            probe_pos, candidate_pos = pivot, split_pos
        return upper_bound + np.minimum(
            self._ends[probe] - probe_pos, self._ends[candidates] - candidate_pos
        )

    def _overlaps(self, probe: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the tokens in each range that also occur in the probe set."""
        probe_ranks = self._ranks[self._starts[probe] : self._ends[probe]]
        self._marks[probe_ranks] = True
        hits = self._marks[self._ranks[concat_ranges(starts, ends - starts)]]
        self._marks[probe_ranks] = False
        return segment_sums(hits, lengths_to_offsets(ends - starts))


def _ceil_div(numerators: np.ndarray, denominator: int) -> np.ndarray:
    return -(-numerators // denominator)
