"""NumPy routines used by random forest tasks: histogram building, node splitting and prediction.

Nodes are stored in a record array. ``left`` is 0 for a leaf; otherwise a row goes to node ``left``, or to ``left + 1``
if its bin is at least ``cut``. ``counts`` holds the bootstrap draws per class, then the number of distinct rows. All
counts are integers and every random draw is derived from a node's ``key``, so a tree does not depend on which task
grows it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from tallyfold.functions.hashing import mix_hash, uniform
from tallyfold.models.binning import MAX_BINS

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(draws) for draws in range(16)])
# Leaf probabilities are rounded to fixed point at this scale, so that sums are exact in any order.
_VOTE_SCALE = 2.0**32


class TreeParams(NamedTuple):
    """Training parameters shared by all tasks that grow one forest."""

    class_weights: np.ndarray
    feature_count: int
    max_depth: float
    min_split: int
    min_leaf: int
    seed: int

    @property
    def slot_count(self) -> int:
        """The number of candidate features per split."""
        return math.isqrt(self.feature_count)


class PruningLimits(NamedTuple):
    """Limits that restrict a trained forest to its first ``tree_count`` trees, pruned by depth and split size."""

    tree_count: int
    max_depth: float
    min_split: int


class Splits(NamedTuple):
    """The best split per node. ``place`` indexes the open nodes, and ``cut`` is 0 if there is no valid split."""

    place: np.ndarray
    slot: np.ndarray
    cut: np.ndarray
    total: np.ndarray
    left: np.ndarray


class NodeAssignments(NamedTuple):
    """Tree traversal state: each ``row`` index, its current ``node``, and its sample weight (``draws``)."""

    row: np.ndarray
    node: np.ndarray
    draws: np.ndarray

    @classmethod
    def bootstrap(
        cls, nodes: np.ndarray, roots: np.ndarray, ids: np.ndarray, seed: int
    ) -> NodeAssignments:
        """Approximate sampling with replacement using Poisson(1) draws, which need no coordination between tasks."""
        uniforms = uniform(mix_hash(ids, seed), nodes["tree"][roots, None])
        is_sampled = uniforms > _POISSON_CDF[0]
        sampled = np.flatnonzero(is_sampled)
        per_root = np.count_nonzero(is_sampled, axis=1)
        uniforms = uniforms.take(sampled)
        # Nearly all draws are small, and a few comparisons are cheaper than a binary search.
        draws = sum(
            ((uniforms > bound).view(np.uint8) for bound in _POISSON_CDF[1:4]),
            np.uint8(1),
        ).astype(int)
        tail_idx = np.flatnonzero(draws == 4)
        draws[tail_idx] = np.searchsorted(_POISSON_CDF, uniforms[tail_idx])
        return cls(
            sampled - (np.arange(len(roots)) * len(ids)).repeat(per_root),
            roots.repeat(per_root),
            draws,
        )

    @classmethod
    def everywhere(cls, roots: np.ndarray, row_count: int) -> NodeAssignments:
        """Assign every row to every root with weight 1."""
        start_nodes = roots.repeat(row_count)
        return cls(
            np.tile(np.arange(row_count), len(roots)),
            start_nodes,
            np.ones(len(start_nodes), int),
        )

    def where(self, mask: np.ndarray) -> NodeAssignments:
        indices = np.flatnonzero(mask)
        return (
            self
            if len(indices) == len(mask)
            else NodeAssignments(*(field.take(indices) for field in self))
        )

    def at_leaves(self, nodes: np.ndarray, bins: np.ndarray) -> NodeAssignments:
        left, feature, cut = (
            np.array(nodes[name], int) for name in ("left", "feature", "cut")
        )
        is_internal = left > 0
        # Leaves point to themselves, so finished rows only need to be filtered out once they are the majority.
        left[~is_internal], cut = np.flatnonzero(~is_internal), np.where(
            is_internal, cut, MAX_BINS
        ).astype(np.uint8)
        leaves, flat_bins = self.node.copy(), bins.ravel()
        pending = np.arange(len(leaves))
        current = self.node
        row_offsets = self.row * bins.shape[1]
        while active_count := np.count_nonzero(active := is_internal.take(current)):
            if 2 * active_count < len(current):
                leaves[pending], active = current, np.flatnonzero(active)
                pending = pending.take(active)
                current = current.take(active)
                row_offsets = row_offsets.take(active)
            current = left.take(current) + (
                flat_bins.take(row_offsets + feature.take(current)) >= cut.take(current)
            )
        leaves[pending] = current
        return self._replace(node=leaves)


def node_dtype(class_count: int, stored: bool = False) -> np.dtype:
    """Return the node dtype used in training or, if ``stored``, the smaller one used by saved forests."""
    fields = [
        ("tree", "<i4"),
        ("parent", "<i4"),
        ("left", "<i4"),
        ("feature", "<i4"),
        ("depth", "<i2"),
    ]
    fields += [
        ("cut", "u1"),
        ("owned", "?"),
        ("counts", "<f4" if stored else "<f8", (class_count + 1,)),
    ]
    return np.dtype(fields if stored else [*fields, ("key", "<u8")], align=True)


def to_storage_format(nodes: np.ndarray) -> np.ndarray:
    storage_dtype = node_dtype(nodes["counts"].shape[1] - 1, stored=True)
    return nodes[list(storage_dtype.names)].astype(storage_dtype)


def create_roots(tree_ids: range, params: TreeParams) -> np.ndarray:
    """Create a root node for each tree ID."""
    roots = np.zeros(len(tree_ids), node_dtype(len(params.class_weights)))
    roots["tree"] = tree_ids
    roots["parent"] = -1
    roots["key"] = mix_hash(roots["tree"], params.seed)
    return roots


def find_roots(nodes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(nodes["parent"] < 0)


def row_counts(nodes: np.ndarray) -> np.ndarray:
    return nodes["counts"][:, -1]


def can_split(nodes: np.ndarray, params: TreeParams) -> np.ndarray:
    """Return a mask of the nodes eligible for splitting. A root that has no counts yet is always eligible."""
    is_impure = np.count_nonzero(nodes["counts"][:, :-1], axis=1) > 1
    has_enough_rows = row_counts(nodes) >= max(params.min_split, 2 * params.min_leaf)
    return (row_counts(nodes) == 0) | (
        is_impure & has_enough_rows & (nodes["depth"] < params.max_depth)
    )


def build_histograms(
    assignments: NodeAssignments,
    positions: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    bins: np.ndarray,
    params: TreeParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted non-empty cells and their counts. A cell encodes (open node position, feature slot, bin)."""
    position = positions.take(assignments.node)
    width = len(params.class_weights) + 1
    flat_bins = bins.ravel()
    row_offsets = assignments.row * bins.shape[1]
    node_offsets = position * MAX_BINS
    histograms = []
    labels = labels.take(assignments.row).astype(int)
    draws = assignments.draws.astype(float)
    # Process one slot at a time to keep the temporary arrays in the CPU cache.
    for slot, slot_features in enumerate(np.ascontiguousarray(features.T)):
        node_bins = node_offsets + flat_bins.take(
            row_offsets + slot_features.take(position)
        )
        rows_per_bin = np.bincount(node_bins)
        occupied = np.flatnonzero(rows_per_bin > 0)
        offsets = np.empty_like(rows_per_bin)
        offsets[occupied] = np.arange(len(occupied)) * width
        counts = np.bincount(
            offsets.take(node_bins) + labels, draws, len(occupied) * width
        ).reshape(-1, width)
        counts[:, -1] = rows_per_bin[occupied]
        histograms.append(
            (
                (occupied // MAX_BINS * params.slot_count + slot) * MAX_BINS
                + occupied % MAX_BINS,
                counts,
            )
        )
    cells, counts = map(np.concatenate, zip(*histograms))
    order = cells.argsort(kind="stable")
    return cells[order], counts.take(order, axis=0).astype(float, copy=False)


def find_best_splits(
    cells: np.ndarray, counts: np.ndarray, params: TreeParams
) -> Splits:
    """Return the split with the lowest class-weighted Gini impurity for each node in the sorted ``cells``."""

    def purity(child_counts: np.ndarray) -> np.ndarray:
        weighted = child_counts[:, :-1] * params.class_weights
        return np.einsum("ck,ck->c", weighted, weighted) / np.maximum(
            np.einsum("ck->c", weighted), 1e-300
        )

    def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.diff(values, prepend=-1) > 0)
        return starts, np.diff(starts, append=len(values))

    node_slots, bins = np.divmod(cells, MAX_BINS)
    positions, slots = np.divmod(node_slots, params.slot_count)
    slot_starts, slot_lengths = find_runs(node_slots)
    node_starts, node_lengths = find_runs(positions)

    # Compute the left and right child counts for a threshold just above each cell.
    left = counts.cumsum(axis=0)
    left -= np.repeat(left[slot_starts] - counts[slot_starts], slot_lengths, axis=0)
    total = left[node_starts + node_lengths - 1]
    right = np.repeat(total, node_lengths, axis=0) - left

    scores = np.where(
        np.minimum(left[:, -1], right[:, -1]) >= params.min_leaf,
        purity(left) + purity(right),
        -1,
    )
    maxima = np.flatnonzero(
        scores == np.repeat(np.maximum.reduceat(scores, node_starts), node_lengths)
    )
    best = maxima[np.searchsorted(maxima, node_starts)]
    midpoints = (bins[best] + bins[np.minimum(best + 1, len(cells) - 1)] + 1) // 2
    return Splits(
        positions[best],
        slots[best],
        np.where(scores[best] < 0, 0, midpoints),
        total,
        left[best],
    )


def grow_trees(
    nodes: np.ndarray,
    open_nodes: np.ndarray,
    find_splits: Callable[[np.ndarray, np.ndarray, np.ndarray], Splits],
    params: TreeParams,
    above_rows: int = 0,
) -> np.ndarray:
    """Split the open nodes, and their descendants that hold more than ``above_rows`` rows, level by level.

    ``find_splits(nodes, positions, features)`` receives each node's position in ``open_nodes`` (or -1) and the features
    sampled for each position. A node with no valid split retries with the next features in its own random permutation.
    """
    tried_counts = np.zeros(len(open_nodes), int)
    while len(open_nodes):
        # Salts 0 and 1 are reserved for the keys of a node's children.
        feature_order = mix_hash(
            nodes["key"][open_nodes, None], 2 + np.arange(params.feature_count)
        ).argsort(axis=1)
        ranks = (
            tried_counts[:, None] + np.arange(params.slot_count)
        ) % params.feature_count
        features = np.take_along_axis(feature_order, ranks, axis=1)
        positions = np.full(len(nodes), -1)
        positions[open_nodes] = np.arange(len(open_nodes))
        splits = find_splits(nodes, positions, features)
        nodes["counts"][open_nodes[splits.place]] = splits.total

        valid = Splits(*(field[splits.cut > 0] for field in splits))
        children = _apply_splits(
            nodes, open_nodes[valid.place], features[valid.place, valid.slot], valid
        )
        new_open = len(nodes) + np.flatnonzero(
            can_split(children, params) & (row_counts(children) > above_rows)
        )
        tried_counts += params.slot_count
        retry = splits.place[
            (splits.cut == 0) & (tried_counts[splits.place] < params.feature_count)
        ]
        retry = retry[can_split(nodes[open_nodes[retry]], params)]
        open_nodes = np.r_[open_nodes[retry], new_open]
        tried_counts = np.r_[tried_counts[retry], np.zeros_like(new_open)]
        nodes = np.concatenate([nodes, children], dtype=nodes.dtype)
    return nodes


def _apply_splits(
    nodes: np.ndarray, parents: np.ndarray, features: np.ndarray, splits: Splits
) -> np.ndarray:
    """Write the splits to the parent nodes in place, and return the children to append to ``nodes``."""
    children = nodes[parents.repeat(2)]
    children["parent"] = parents.repeat(2)
    children["depth"] += 1
    children["key"] = mix_hash(children["key"], np.arange(len(children)) % 2)
    children["counts"][0::2] = splits.left
    children["counts"][1::2] = splits.total - splits.left
    nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
    nodes["feature"][parents] = features
    nodes["cut"][parents] = splits.cut
    return children


def extract_paths(top_nodes: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Initialize a subtree group with the smallest full trees containing ``leaves``, which are marked as ``owned``."""
    selected, level = [leaves], leaves
    while len(level := np.setdiff1d(top_nodes["parent"][level], [-1])):
        selected += [level, top_nodes["left"][level], top_nodes["left"][level] + 1]
    selected = np.unique(np.concatenate(selected))
    paths = top_nodes[selected]
    paths["owned"] = np.isin(selected, leaves)
    paths["left"] = np.where(
        np.isin(paths["left"], selected), np.searchsorted(selected, paths["left"]), 0
    )
    paths["parent"] = np.where(
        paths["parent"] < 0, -1, np.searchsorted(selected, paths["parent"])
    )
    return paths


def grow_subtrees(
    paths: np.ndarray,
    open_nodes: np.ndarray,
    ids: np.ndarray,
    labels: np.ndarray,
    bins: np.ndarray,
    params: TreeParams,
) -> np.ndarray:
    """Fully grow a subtree group's open leaves, given all the rows that reach them."""
    assignments = NodeAssignments.bootstrap(paths, find_roots(paths), ids, params.seed)

    def find_splits(
        nodes: np.ndarray, positions: np.ndarray, features: np.ndarray
    ) -> Splits:
        nonlocal assignments
        assignments = assignments.at_leaves(nodes, bins)
        assignments = assignments.where(positions[assignments.node] >= 0)
        return find_best_splits(
            *build_histograms(assignments, positions, features, labels, bins, params),
            params,
        )

    return grow_trees(paths, open_nodes, find_splits, params)


def attach_subtrees(
    top_nodes: np.ndarray, group_ids: np.ndarray, groups: Sequence[np.ndarray]
) -> np.ndarray:
    """Assemble complete trees by replacing each top-tree leaf with the subtree grown in its group."""
    parts = [to_storage_format(top_nodes)]
    node_count = len(top_nodes)
    order = np.argsort(group_ids, kind="stable")
    leaves_by_group = np.split(
        order, np.searchsorted(group_ids[order], np.arange(len(groups)))
    )[1:]
    for leaves, group in zip(leaves_by_group, groups):
        is_descendant = (group["parent"] >= 0) & group["owned"][group["parent"]]
        is_subtree_root = group["owned"] & ~is_descendant
        new_indices = node_count + np.cumsum(is_descendant) - 1
        new_indices[is_subtree_root] = leaves
        reindexed = group.copy()
        reindexed["left"] = np.where(group["left"] > 0, new_indices[group["left"]], 0)
        reindexed["parent"] = new_indices[group["parent"]]
        reindexed["parent"][is_subtree_root] = top_nodes["parent"][leaves]
        parts[0][leaves] = reindexed[is_subtree_root]
        parts.append(reindexed[is_descendant])
        node_count += len(parts[-1])
    return np.concatenate(parts, dtype=parts[0].dtype)


def concat_subtree_groups(groups: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate subtree groups into one node array, in which each group keeps its own roots."""
    nodes = np.concatenate(groups, dtype=groups[0].dtype)
    sizes = np.array(list(map(len, groups)))
    offsets = (sizes.cumsum() - sizes).repeat(sizes)
    nodes["left"] += offsets * (nodes["left"] > 0)
    nodes["parent"] += offsets * (nodes["parent"] >= 0)
    return nodes


class TreeEnsemblePredictor:
    """Scores rows against a set of trees. Construction scans every node, so a task reuses it for all its rows."""

    def __init__(
        self,
        nodes: np.ndarray,
        class_weights: np.ndarray,
        variants: Sequence[PruningLimits],
    ):
        weighted = nodes["counts"][:, :-1] * class_weights
        scaled_probs = np.rint(
            weighted
            * (_VOTE_SCALE / np.maximum(weighted.sum(axis=1, keepdims=True), 1e-30))
        )
        self._nodes, self._readings = nodes, variants
        self._shares = np.vstack([scaled_probs, np.zeros(len(class_weights))])
        zero_vote_idx = len(scaled_probs)
        self._voting_nodes = {
            limits: np.where(
                nodes["owned"], _find_pruned_leaves(nodes, *limits), zero_vote_idx
            )
            for limits in {
                (variant.max_depth, variant.min_split) for variant in variants
            }
        }

    def votes(self, bins: np.ndarray) -> np.ndarray:
        """Return the summed, scaled leaf probabilities (row x variant x class), counting only ``owned`` leaves."""
        nodes = self._nodes
        roots = find_roots(self._nodes)
        leaves = (
            NodeAssignments.everywhere(roots, len(bins))
            .at_leaves(nodes, bins)
            .node.reshape(len(roots), len(bins))
        )
        sums = np.zeros((len(self._readings), len(bins), self._shares.shape[1]))
        tree_ids = nodes["tree"][roots]
        for limits, pruned_leaves in self._voting_nodes.items():
            # Process variants by increasing tree count, so that each extends the previous running total.
            total, trees_summed = np.zeros(sums.shape[1:]), 0
            for variant, i in sorted(
                (variant, i) for i, variant in enumerate(self._readings)
            ):
                if (variant.max_depth, variant.min_split) == limits:
                    for root in np.flatnonzero(
                        (trees_summed <= tree_ids) & (tree_ids < variant.tree_count)
                    ):
                        total += self._shares.take(
                            pruned_leaves.take(leaves[root]), axis=0
                        )
                    sums[i], trees_summed = total, variant.tree_count
        return sums.swapaxes(0, 1)


def _find_pruned_leaves(
    nodes: np.ndarray, max_depth: float, min_split: int
) -> np.ndarray:
    """Map each node to its highest ancestor that these limits would not have split, or to itself if there is none."""
    is_terminal = (nodes["depth"] >= max_depth) | (row_counts(nodes) < min_split)
    ancestors = np.where(
        (nodes["parent"] >= 0) & is_terminal[nodes["parent"]],
        nodes["parent"],
        np.arange(len(nodes)),
    )
    while (ancestors != (next_ancestors := ancestors[ancestors])).any():
        ancestors = next_ancestors
    return ancestors
