"""Histogram computation and tree construction for a single boosting round.

Each row's gradient and Hessian are quantised to fixed point. Within a block they are packed into one integer, and
their sums are transferred as one complex number. Fixed-point sums are exact, so the trees do not depend on
partitioning or task completion order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

from tallyfold.models.binning import BinEncoding

# L2 penalty on leaf values, and the minimum Hessian sum required in a leaf.
L2_PENALTY = 1.0
MIN_CHILD_WEIGHT = 1.0
_MIN_GAIN = 1e-6
_FIXED_POINT_SCALE = 2.0**16
_NO_SPLIT = 255
# A weight packs the Hessian in its low bits and the gradient in its high bits, each wide enough for a block's sum.
_HESSIAN_BITS = 31
# Rows per leaf at which it becomes faster to build a joint histogram per packed byte and marginalise it per feature.
_JOINT_ROWS = 64

Arrays = tuple[np.ndarray, ...]


class HistogramLayout(NamedTuple):
    """Layout of the histogram columns (cells): one per feature and non-zero bin, then one for the total of all rows."""

    feature: np.ndarray
    bin: np.ndarray
    last_of_feature: np.ndarray
    packing: BinEncoding

    @classmethod
    def of(cls, edges: np.ndarray) -> HistogramLayout:
        features, edge_indices = np.nonzero(np.isfinite(edges))
        return cls(
            features,
            edge_indices + 1,
            np.searchsorted(features, features, side="right") - 1,
            BinEncoding.of(edges),
        )

    def row_sets(
        self, packed_bins: np.ndarray, features: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """For each (feature, threshold) pair, return a bitset of the rows whose bin is at or above the threshold."""
        cells, inverse_indices = np.unique(
            self.feature.searchsorted(features) + thresholds - 1, return_inverse=True
        )
        goes_right = self.packing.unpack(packed_bins, self.feature[cells]) >= self.bin[
            cells, None
        ].astype(np.uint8)
        return np.packbits(goes_right, axis=1)[inverse_indices]

    def histograms(
        self,
        packed_bins: np.ndarray,
        leaf_indices: np.ndarray,
        row_indices: np.ndarray,
        weights: np.ndarray,
        leaf_count: int,
    ) -> np.ndarray:
        """Sum gradients and Hessians by leaf and cell, given parallel arrays of leaves, rows and weights."""
        is_joint = len(row_indices) >= _JOINT_ROWS * leaf_count
        offsets = {
            bit_width: leaf_indices << bit_width
            for bit_width in ([8] if is_joint else set(self.packing.bits.tolist()))
        }

        def sum_weights(values: np.ndarray, bit_width: int) -> np.ndarray:
            leaf_sums = np.zeros((leaf_count, 1 << bit_width), np.int64)
            np.add.at(leaf_sums.ravel(), offsets[bit_width] + values, weights)
            return np.ascontiguousarray(leaf_sums.T)

        return self._by_cell(
            (column.take(row_indices) for column in packed_bins),
            sum_weights,
            leaf_count,
            is_joint,
        )

    def whole_histograms(
        self, packed_bins: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Like :meth:`histograms`, but for a dense weight matrix (leaf x row), which avoids gathering rows."""

        def sum_weights(values: np.ndarray, bit_width: int) -> np.ndarray:
            leaf_sums = np.zeros((len(weights), 1 << bit_width), np.int64)
            for sums, row_weights in zip(leaf_sums, weights):
                np.add.at(sums, values, row_weights)
            return np.ascontiguousarray(leaf_sums.T)

        return self._by_cell(
            (column.astype(np.intp) for column in packed_bins),
            sum_weights,
            len(weights),
            is_joint=True,
        )

    def _by_cell(
        self,
        columns: Iterable[np.ndarray],
        sum_weights: Callable,
        leaf_count: int,
        is_joint: bool,
    ) -> np.ndarray:
        """Build histograms from packed byte columns, using ``sum_weights`` to aggregate by value and leaf."""
        encoding = self.packing
        feature_offsets = self.feature.searchsorted(
            np.arange(len(encoding.byte) + 1)
        ).tolist()
        sums = np.empty((len(self.feature) + 1, leaf_count), np.int64)
        for byte_index, values in enumerate(columns):
            joint_sums = sum_weights(values, 8) if is_joint else None
            features = np.flatnonzero(encoding.byte == byte_index)
            # Iterate in shift order so that each feature occupies the lowest remaining bits.
            for feature in features[encoding.shift[features].argsort()].tolist():
                bit_width = int(encoding.bits[feature])
                start = feature_offsets[feature]
                end = feature_offsets[feature + 1]
                if is_joint:
                    joint_sums = joint_sums.reshape(-1, 1 << bit_width, leaf_count)
                    bin_sums = joint_sums.sum(axis=0)
                    joint_sums = joint_sums.sum(axis=1)
                else:
                    bin_sums = sum_weights(values & (1 << bit_width) - 1, bit_width)
                    values = values >> bit_width
                sums[start:end] = bin_sums[1 : 1 + end - start]
        sums[-1] = bin_sums.sum(axis=0)
        sums, histograms = np.ascontiguousarray(sums.T), np.empty(
            (leaf_count, len(sums)), complex
        )
        histograms.real, histograms.imag = (
            sums >> _HESSIAN_BITS,
            sums & (1 << _HESSIAN_BITS) - 1,
        )
        return histograms

    def at_or_above(self, histograms: np.ndarray) -> np.ndarray:
        """Return per-feature suffix sums: each cell plus all higher bins of the same feature."""
        prefix_sums = histograms.cumsum(axis=1)
        return (
            prefix_sums.take(self.last_of_feature, axis=1)
            - prefix_sums[:, :-1]
            + histograms[:, :-1]
        )


class RoundTrees(NamedTuple):
    """The trees of one round as flat node arrays; node k is the root for class k.

    A row goes to ``left`` if its bin is below ``cut``, and to ``left + 1`` otherwise. A leaf points to itself.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: np.ndarray

    @classmethod
    def leaves(cls, nodes: np.ndarray, values: np.ndarray, depth: int) -> RoundTrees:
        nodes, thresholds = nodes.astype(np.int32), np.full(
            len(nodes), _NO_SPLIT, np.uint8
        )
        return cls(
            np.zeros_like(nodes),
            thresholds,
            nodes,
            values.astype(np.float32),
            np.full(len(nodes), depth, "i2"),
        )

    def split(
        self,
        parents: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
        children: RoundTrees,
    ) -> RoundTrees:
        """Return a copy with a consecutive pair of ``children`` attached to each node in ``parents``."""
        trees = RoundTrees(*map(np.concatenate, zip(self, children)))
        trees.feature[parents], trees.cut[parents], trees.left[parents] = (
            features,
            thresholds,
            children.left[::2],
        )
        return trees

    def outputs(self, bins: np.ndarray, class_count: int) -> np.ndarray:
        """Return this round's contribution to the margins (class x row)."""
        columns = np.ascontiguousarray(bins.T)
        if len(self.left) <= 256:
            return self.value.take(self._leaves_by_split(columns, class_count))
        nodes = np.arange(class_count)[:, None]
        flat_bins = columns.ravel()
        row_indices = np.arange(len(bins))
        column_offsets = self.feature.astype(int) * len(bins)
        left = self.left.astype(int)
        for _ in range(self.depth[-1]):
            nodes = left[nodes] + (
                flat_bins[column_offsets[nodes] + row_indices] >= self.cut[nodes]
            )
        return self.value[nodes]

    def _leaves_by_split(self, columns: np.ndarray, class_count: int) -> np.ndarray:
        """Assign rows to leaves with one column comparison per split; faster than per-row lookups for small trees."""
        nodes = np.arange(class_count, dtype=np.uint8)[:, None].repeat(
            columns.shape[1], axis=1
        )
        node_classes = np.arange(len(self.left))
        for node in np.flatnonzero(self.cut != _NO_SPLIT).tolist():
            left = int(self.left[node])
            current_nodes = nodes[node_classes[node]]
            node_classes[left : left + 2] = node_classes[node]
            goes_right = columns[self.feature[node]] >= self.cut[node]
            current_nodes += (current_nodes == node).view(np.uint8) * (
                goes_right.view(np.uint8) + (left - node)
            )
        return nodes

    def row_sets(
        self, root_bitsets: np.ndarray, layout: HistogramLayout, packed_bins: np.ndarray
    ) -> np.ndarray:
        """Return a bitset of the rows in each node, using two bitwise operations per split."""
        bitsets = np.empty((len(self.left), root_bitsets.shape[1]), np.uint8)
        bitsets[: len(root_bitsets)] = root_bitsets
        internal_nodes = np.flatnonzero(self.cut != _NO_SPLIT)
        bitsets[self.left[internal_nodes] + 1] = layout.row_sets(
            packed_bins, self.feature[internal_nodes], self.cut[internal_nodes]
        )
        for parents in np.split(
            internal_nodes,
            self.depth[internal_nodes].searchsorted(range(1, self.depth[-1])),
        ):
            right_bitsets = bitsets[parents] & bitsets[self.left[parents] + 1]
            bitsets[self.left[parents]], bitsets[self.left[parents] + 1] = (
                bitsets[parents] ^ right_bitsets,
                right_bitsets,
            )
        return bitsets


class GrowthState(NamedTuple):
    """A round's partially built trees, their open leaves (those that may still split) and each open leaf's class."""

    trees: RoundTrees
    open_nodes: np.ndarray
    open_classes: np.ndarray

    @classmethod
    def roots(cls, class_count: int) -> GrowthState:
        roots = np.arange(class_count)
        return cls(RoundTrees.leaves(roots, np.zeros(class_count), 0), roots, roots)

    @classmethod
    def of(cls, arrays: Arrays) -> GrowthState:
        return cls(RoundTrees(*arrays[:-2]), *arrays[-2:])

    def arrays(self) -> Arrays:
        """Convert to plain arrays for transfer between passes, to avoid serialising the class definition."""
        return *self.trees, self.open_nodes, self.open_classes

    def deeper(
        self,
        histograms: np.ndarray,
        layout: HistogramLayout,
        feature_mask: np.ndarray,
        max_depth: int,
        learning_rate: float,
    ) -> GrowthState:
        """Split every open leaf with sufficient second-order gain, following Chen and Guestrin (2016).

        ``histograms`` covers all rows of each open leaf, and ``feature_mask`` marks the features each class may use.
        """
        trees = self.trees
        totals = histograms[:, -1]
        depth = self.trees.depth[-1] + 1
        if depth == 1:
            trees = trees._replace(
                value=(learning_rate * _newton_step(totals)).astype(np.float32)
            )
        suffix_sums = layout.at_or_above(histograms)
        split_scores = (
            _leaf_gain(suffix_sums) + _leaf_gain(totals[:, None] - suffix_sums)
        ) * feature_mask[:, layout.feature][self.open_classes]
        gains = split_scores.max(axis=1, initial=0) - np.maximum(_leaf_gain(totals), 0)
        leaves_to_split = np.flatnonzero(gains > _MIN_GAIN * _FIXED_POINT_SCALE)
        if not len(leaves_to_split):
            return GrowthState(trees, leaves_to_split, leaves_to_split)

        best_cells = split_scores[leaves_to_split].argmax(axis=1)
        right_totals = suffix_sums[leaves_to_split, best_cells]
        child_totals = np.column_stack(
            [totals[leaves_to_split] - right_totals, right_totals]
        ).ravel()
        children = len(trees.left) + np.arange(len(child_totals))
        leaves = RoundTrees.leaves(
            children, learning_rate * _newton_step(child_totals), depth
        )
        trees = trees.split(
            self.open_nodes[leaves_to_split],
            layout.feature[best_cells],
            layout.bin[best_cells],
            leaves,
        )
        is_splittable = (
            child_totals.imag >= 2 * MIN_CHILD_WEIGHT * _FIXED_POINT_SCALE
        ) & (depth < max_depth)
        return GrowthState(
            trees,
            children[is_splittable],
            self.open_classes[leaves_to_split].repeat(2)[is_splittable],
        )


class Gradients(NamedTuple):
    """Per-round state cached with a block's margins: root row bitsets, root histograms and softmax normalisation terms.

    Every pass reads the entire cache but aggregates few rows, so gradients and Hessians are recomputed from each
    row's maximum margin (``highest``) and softmax denominator (``totals``) instead of being cached.
    """

    highest: np.ndarray
    totals: np.ndarray
    in_roots: np.ndarray
    at_roots: np.ndarray

    @classmethod
    def at(
        cls,
        margins: np.ndarray,
        labels: np.ndarray,
        sample_mask: np.ndarray | bool,
        layout: HistogramLayout,
        packed_bins: np.ndarray,
    ) -> Gradients:
        """Compute the gradient state for ``margins``. ``sample_mask`` selects the rows for each class's tree."""
        exponentials = np.exp(margins - (max_margins := margins.max(axis=0)))
        exp_sums = exponentials.sum(axis=0)
        weights = _weights(
            exponentials / exp_sums, labels == np.arange(len(margins))[:, None]
        )
        weights *= sample_mask
        return cls(
            max_margins,
            exp_sums,
            np.packbits(weights != 0, axis=1),
            layout.whole_histograms(packed_bins, weights),
        )

    def histograms(
        self,
        state: GrowthState,
        margins: np.ndarray,
        labels: np.ndarray,
        layout: HistogramLayout,
        packed_bins: np.ndarray,
    ) -> np.ndarray:
        """Return each open leaf's gradient and Hessian sums per cell, with the total in the last column.

        A leaf holding more than half of its tree's rows is derived from the root by histogram subtraction.
        """
        trees, open_nodes, open_classes = state
        if trees.depth[-1] == 0:
            return self.at_roots
        bitsets = trees.row_sets(self.in_roots, layout, packed_bins)
        row_counts = np.bitwise_count(bitsets).sum(axis=1, dtype=np.int32)
        derived_leaves = np.flatnonzero(
            2 * row_counts[open_nodes] > row_counts[open_classes]
        )
        roots = open_classes[derived_leaves]
        tree_slices = list(
            map(
                slice,
                open_classes.searchsorted(roots),
                open_classes.searchsorted(roots, side="right"),
            )
        )
        # Reuse each derived leaf's slot to aggregate the tree's closed leaves, which must also be subtracted.
        scan_bitsets = bitsets[open_nodes]
        for leaf, root, tree_slice in zip(derived_leaves, roots, tree_slices):
            scan_bitsets[leaf] = bitsets[root] ^ np.bitwise_or.reduce(
                scan_bitsets[tree_slice]
            )

        leaf_indices, row_indices = _find_set_bits(scan_bitsets)
        classes = open_classes.take(leaf_indices)
        exponentials = np.exp(
            margins.take(classes * margins.shape[1] + row_indices)
            - self.highest.take(row_indices)
        )
        weights = _weights(
            exponentials / self.totals.take(row_indices),
            labels.take(row_indices) == classes,
        )
        histograms = layout.histograms(
            packed_bins, leaf_indices, row_indices, weights, len(open_nodes)
        )
        for leaf, root, tree_slice in zip(derived_leaves, roots, tree_slices):
            histograms[leaf] = self.at_roots[root] - histograms[tree_slice].sum(axis=0)
        return histograms


def _weights(probabilities: np.ndarray, is_true_class: np.ndarray) -> np.ndarray:
    """Compute the fixed-point gradient and Hessian of the softmax loss and pack each pair into one integer."""
    weights = np.rint(_FIXED_POINT_SCALE * (probabilities - is_true_class)).astype(
        np.int64
    )
    weights <<= _HESSIAN_BITS
    weights += np.rint(
        2 * _FIXED_POINT_SCALE * probabilities * (1 - probabilities)
    ).astype(np.int32)
    return weights


def _find_set_bits(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitset index and row index of every set bit."""
    nonzero_offsets = np.flatnonzero(bitsets > 0)
    bit_indices = np.flatnonzero(
        np.unpackbits(bitsets.take(nonzero_offsets)).view(bool)
    )
    (bitset_indices, byte_offsets), byte_indices = (
        np.divmod(nonzero_offsets, bitsets.shape[1]),
        bit_indices >> 3,
    )
    return (
        bitset_indices.take(byte_indices),
        (8 * (byte_offsets - np.arange(len(byte_offsets)))).take(byte_indices)
        + bit_indices,
    )


def _newton_step(sums: np.ndarray) -> np.ndarray:
    return -sums.real / (sums.imag + L2_PENALTY * _FIXED_POINT_SCALE)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return a leaf's loss reduction, or a large negative value if its Hessian sum is below ``MIN_CHILD_WEIGHT``."""
    regularised_hessian = sums.imag + L2_PENALTY * _FIXED_POINT_SCALE
    gain = np.square(sums.real)
    gain /= regularised_hessian
    np.putmask(
        gain,
        regularised_hessian < (MIN_CHILD_WEIGHT + L2_PENALTY) * _FIXED_POINT_SCALE,
        -1e30,
    )
    return gain
