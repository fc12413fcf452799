"""Multiclass gradient-boosted trees with softmax loss, since Spark ML's GBTClassifier is binary only.

Rows stay partitioned and are cached with their margins. Each pass aggregates the histograms of one tree level for all
classes and runs in a batch, so a batch needs as many passes as its deepest run. Runs are divided into groups called
*lanes*. A task holds one partition's margins for one lane, which bounds its memory regardless of the number of runs.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from tallyfold.functions.arrays import map_vectors, to_matrix
from tallyfold.functions.hashing import mix_hash, uniform
from tallyfold.functions.probabilities import (
    ABSENT_CLASS_MARGIN,
    PREDICTION_SCHEMA,
    predict_from_probabilities,
    softmax,
)
from tallyfold.models.binning import BinEncoding, fit_edges, to_bins
from tallyfold.models.blocks import Block, BlockDataset, SerialisedFunction
from tallyfold.models.boosting_trees import (
    Arrays,
    HistogramLayout,
    Gradients,
    GrowthState,
    RoundTrees,
)
from tallyfold.models.settings import require
from tallyfold.models.training import TrainingSet
from tallyfold.operators.tables import fingerprint
from tallyfold.session import map_concurrently, free_unused, task_slots
from tallyfold.sources import files

# Hyperparameter values for a full grid search.
GRID = {
    "feature_share": [0.8, 1.0],
    "learning_rate": [0.01, 0.1],
    "max_depth": [3, 6, 10],
    "round_count": [100, 200],
    "row_share": [0.8, 1.0],
}

# Per-task memory budget for margins, gradients and histograms.
LANE_BYTES = 256 * 2**20
# Margins are cached every round and also checkpointed at this interval, in rounds.
CHECKPOINT_EVERY = 10
# Threshold on rows x runs at which stale checkpoints use enough disk to justify eager cleanup.
FREEING_ROWS = 1_000_000


@dataclass(frozen=True)
class Settings:
    """Boosting hyperparameters. Each round fits one tree per class on the given fractions of rows and features."""

    round_count: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0

    def __post_init__(self) -> None:
        require(
            self.round_count >= 1 and self.max_depth >= 1,
            "round_count and max_depth must be at least 1",
        )
        require(self.learning_rate > 0, "learning_rate must be positive")
        require(
            0 < self.row_share <= 1 and 0 < self.feature_share <= 1,
            "shares must be above 0 and at most 1",
        )


class Model(NamedTuple):
    """A boosted tree ensemble. ``base`` holds the initial margins, which are equal for all classes seen in training.

    The model is shipped to every task. Its size is bounded by rounds, classes and depth, regardless of row count.
    """

    edges: np.ndarray
    base: np.ndarray
    rounds: tuple[RoundTrees, ...] = ()

    def staged_margins(self, vectors: np.ndarray) -> Iterable[np.ndarray]:
        """Yield the margins (class x row) before the first round and after each round."""
        bins = np.asfortranarray(to_bins(vectors, self.edges))
        margins = np.repeat(self.base[:, None].astype(np.float32), len(vectors), axis=1)
        yield margins
        for trees in self.rounds:
            margins = margins + trees.outputs(bins, len(self.base))
            yield margins

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        return deque(self.staged_margins(vectors), maxlen=1).pop()

    def predict(self, rows: DataFrame) -> DataFrame:
        prediction = map_vectors(
            lambda vectors: predict_from_probabilities(
                _class_probabilities(self.margins(vectors))
            ),
            PREDICTION_SCHEMA,
            "features",
        )
        return rows.withColumn("answer", prediction)

    def save(self, spark: SparkSession, folder: str) -> None:
        node_arrays = dict(
            zip(RoundTrees._fields, map(np.concatenate, zip(*self.rounds)))
        )
        end_offsets = np.cumsum([len(trees.left) for trees in self.rounds])
        files.write_arrays(
            spark,
            f"{folder}/arrays.npz",
            edges=self.edges,
            base=self.base,
            ends=end_offsets,
            **node_arrays,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, settings: Settings) -> Model:
        arrays = files.read_arrays(spark, f"{folder}/arrays.npz")
        fields = (
            np.split(arrays[name], arrays["ends"][:-1]) for name in RoundTrees._fields
        )
        return cls(arrays["edges"], arrays["base"], tuple(map(RoundTrees, *fields)))


class _TrainingRun(NamedTuple):
    """A single fit with the given hyperparameters, excluding the rows in fold ``held_out``."""

    settings: Settings
    held_out: int | None
    seed: int

    def features(self, round_no: int, class_count: int, width: int) -> np.ndarray:
        """Return the feature subsampling mask (class x feature) for this round."""
        hashes = mix_hash(
            mix_hash(_tree_numbers(round_no, class_count), self.seed), np.arange(width)
        )
        return hashes.argsort(axis=1).argsort(axis=1) < max(
            int(self.settings.feature_share * width), 1
        )

    def sampled(
        self, round_no: int, class_count: int, sampling_keys: np.ndarray
    ) -> np.ndarray | bool:
        """Return the row subsampling mask (class x row) for this round, or ``True`` if subsampling is disabled."""
        fraction = self.settings.row_share
        return (
            fraction == 1
            or uniform(sampling_keys, _tree_numbers(round_no, class_count)) < fraction
        )


class _BinnedBlock(NamedTuple):
    """A block binned once and shared by the runs in a lane that hold out the same fold. Held-out rows come last.

    ``keys`` covers only the training rows, and ``packed`` holds the bins. The dictionaries are keyed by run ID.
    """

    cells: HistogramLayout
    keys: np.ndarray
    labels: np.ndarray
    packed: np.ndarray
    margins: dict[int, np.ndarray]
    gradients: dict[int, Gradients]

    @classmethod
    def of(
        cls, block: Block, start: Model, run: _TrainingRun, run_ids: Sequence[int]
    ) -> _BinnedBlock:
        is_held_out = block.folds == run.held_out
        block = block.take(np.argsort(is_held_out, kind="stable"))
        train_slice = slice(np.count_nonzero(~is_held_out))
        cells = HistogramLayout.of(start.edges)
        bins = to_bins(block.values, start.edges)
        sampling_keys = mix_hash(block.ids[train_slice], run.seed)
        margins = dict.fromkeys(run_ids, start.margins(block.values))
        return cls(
            cells, sampling_keys, block.labels, cells.packing.pack(bins), margins, {}
        )

    @classmethod
    def from_cache(cls, cached: tuple) -> _BinnedBlock:
        (*layout_fields, encoding_fields), *fields, gradients = cached
        return cls(
            HistogramLayout(*layout_fields, BinEncoding(*encoding_fields)),
            *fields,
            {run_id: Gradients(*arrays) for run_id, arrays in gradients.items()},
        )

    def for_cache(self) -> tuple:
        """Convert to plain tuples to avoid serialising class definitions with every block in every round."""
        layout_fields = *self.cells[:-1], tuple(self.cells.packing)
        return (
            layout_fields,
            *self[1:-1],
            {run_id: tuple(gradients) for run_id, gradients in self.gradients.items()},
        )

    @property
    def trained(self) -> np.ndarray:
        return self.packed[:, : len(self.keys)]

    def in_round(
        self, round_no: int, runs: dict[int, _TrainingRun], grown: dict[int, RoundTrees]
    ) -> _BinnedBlock:
        """Update the margins with the previous round's trees and compute gradients for the active runs."""
        train_slice = slice(len(self.keys))
        margins = {}
        gradients = {}
        for run_id in runs.keys() & self.margins.keys():
            margins[run_id] = run_margins = self.margins_with(run_id, grown.get(run_id))
            sample_mask = runs[run_id].sampled(round_no, len(run_margins), self.keys)
            gradients[run_id] = Gradients.at(
                run_margins[:, train_slice],
                self.labels[train_slice],
                sample_mask,
                self.cells,
                self.trained,
            )
        return self._replace(margins=margins, gradients=gradients)

    def histograms(self, run_id: int, state: GrowthState) -> np.ndarray:
        return self.gradients[run_id].histograms(
            state, self.margins[run_id], self.labels, self.cells, self.trained
        )

    def margins_with(self, run_id: int, trees: RoundTrees | None) -> np.ndarray:
        margins = self.margins[run_id]
        if trees is None:
            return margins
        return margins + trees.outputs(
            self.cells.packing.unpack(self.packed).T, len(margins)
        )


def _class_probabilities(margins: np.ndarray) -> np.ndarray:
    return softmax(margins.astype(float))


def _tree_numbers(round_no: int, class_count: int) -> np.ndarray:
    return round_no * class_count + np.arange(class_count)[:, None]


def untrained(training: TrainingSet, held_out: int | None = None) -> Model:
    base_margins = np.where(
        training.part(held_out).class_sizes > 0, 0, ABSENT_CLASS_MARGIN
    )
    return Model(training.shared(fit_edges, held_out), base_margins)


def fit(training: TrainingSet, settings: Settings, start: Model | None = None) -> Model:
    """Train up to ``round_count`` rounds. Resuming from ``start`` gives the same model as an uninterrupted run."""
    start = start or untrained(training)
    rounds = _boost(
        training,
        [_TrainingRun(settings, None, training.seed)],
        {None: start},
        task_slots(training.spark),
    )
    return start._replace(
        rounds=(*start.rounds, *(trees_by_run[0] for trees_by_run, _ in rounds))
    )


def fit_with_checkpoints(
    training: TrainingSet, settings: Settings, folder: str, save_every: int = 25
) -> Model:
    """Like :func:`fit`, but save checkpoints in ``folder`` and resume from the one with the most rounds.

    A checkpoint is reused only if it was trained on the same rows with the same settings.
    """
    spark = training.spark
    metadata = {
        "rows": fingerprint(training.rows),
        "seed": training.seed,
        **asdict(replace(settings, round_count=1)),
    }
    checkpoint_rounds = [
        *range(save_every, settings.round_count, save_every),
        settings.round_count,
    ]
    saved_rounds = [
        round_count
        for round_count in checkpoint_rounds
        if files.read_marker(spark, f"{folder}/{round_count}/origin.json") == metadata
    ]
    model = (
        Model.load(spark, f"{folder}/{saved_rounds[-1]}", settings)
        if saved_rounds
        else untrained(training)
    )
    for round_count in checkpoint_rounds:
        if round_count > len(model.rounds):
            model = fit(training, replace(settings, round_count=round_count), model)
            files.clear_marker(spark, f"{folder}/{round_count}/origin.json")
            model.save(spark, f"{folder}/{round_count}")
            files.write_json(spark, f"{folder}/{round_count}/origin.json", metadata)
    return model


def cross_validate(training: TrainingSet, candidates: Sequence[Settings]) -> DataFrame:
    """Cross-validate the candidates. Those that differ only in ``round_count`` share a run, which keeps only margins.

    Runs are batched by depth so that no pass reads the margins of runs that have already finished the round.
    Batches run concurrently, and shallower ones get fewer task slots so that they finish with the deepest.
    """
    spark = training.spark
    folds = training.folds
    confusion_counts = training.no_counts(len(candidates))
    max_round_settings = {
        replace(c, round_count=1): c
        for c in sorted(candidates, key=lambda c: c.round_count)
    }
    initial_models = dict(
        zip(
            folds,
            map_concurrently(spark, lambda fold: untrained(training, fold), folds),
        )
    )
    depths = sorted({candidate.max_depth for candidate in candidates}, reverse=True)

    def evaluate_depth(depth: int) -> None:
        runs = [
            _TrainingRun(s, fold, training.seed)
            for fold, s in product(folds, max_round_settings.values())
            if s.max_depth == depth
        ]
        slot_count = math.ceil(task_slots(spark) * (depth / depths[0]) ** 2)
        for round_count, (trees_by_run, dataset) in enumerate(
            _boost(training, runs, initial_models, slot_count), 1
        ):
            completed_indices = [
                i
                for i, c in enumerate(candidates)
                if (c.max_depth, c.round_count) == (depth, round_count)
            ]
            if completed_indices:
                result_bytes = len(runs) * confusion_counts[0, 0].nbytes
                counts_by_run = dataset.total_by_key(
                    partial(_count_held_out_confusion, trees_by_run),
                    lambda _, sums: sums,
                    result_bytes,
                )
                for candidate_index, fold in product(completed_indices, folds):
                    run = _TrainingRun(
                        max_round_settings[
                            replace(candidates[candidate_index], round_count=1)
                        ],
                        fold,
                        training.seed,
                    )
                    confusion_counts[candidate_index, fold] = counts_by_run[
                        runs.index(run)
                    ]

    map_concurrently(spark, evaluate_depth, depths)
    return training.confusion_table(confusion_counts)


def compute_loss_curve(model: Model, examples: DataFrame) -> DataFrame:
    """Compute ``tree_count``, mean training log loss and test accuracy after each round, in a single scan."""

    def compute_batch_metrics(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            labels, is_test = batch["label"].to_numpy(), batch["is_test"].to_numpy(
                zero_copy_only=False
            )
            train_indices = np.flatnonzero(~is_test)
            partial_sums = [
                {
                    "round_no": round_no,
                    "loss": -np.log(
                        _class_probabilities(margins)[
                            labels[train_indices], train_indices
                        ]
                    ).sum(),
                    "train_rows": len(train_indices),
                    "hits": int((margins.argmax(axis=0) == labels)[is_test].sum()),
                    "test_rows": int(is_test.sum()),
                }
                for round_no, margins in enumerate(
                    model.staged_margins(to_matrix(batch["features"]))
                )
            ]
            yield pa.RecordBatch.from_pylist(partial_sums)

    return (
        examples.mapInArrow(
            compute_batch_metrics,
            "round_no bigint, loss double, train_rows bigint, hits bigint, test_rows bigint",
        )
        .groupBy("round_no")
        .agg(
            try_divide(F.sum("loss"), F.sum("train_rows")).alias("train_loss"),
            try_divide(F.sum("hits"), F.sum("test_rows")).alias("test_accuracy"),
        )
        .selectExpr(
            "int(round_no) AS round_no",
            f"int(round_no * {np.count_nonzero(model.base == 0)}) AS tree_count",
            "train_loss",
            "test_accuracy",
        )
    )


def _boost(
    training: TrainingSet,
    runs: Sequence[_TrainingRun],
    starts: dict[int | None, Model],
    slot_count: int,
) -> Iterator[tuple[dict[int, RoundTrees], BlockDataset]]:
    """Train all runs in lockstep, each starting from its fold's initial model.

    After each round, yield the new trees by run ID and the blocks, whose margins do not yet include those trees.
    """
    layouts = {fold: HistogramLayout.of(start.edges) for fold, start in starts.items()}
    lanes = _group_runs(
        training, runs, max(len(layout.bin) for layout in layouts.values()), slot_count
    )
    cached_datasets = [
        training.blocks.in_lanes(
            [partial(_init_run_group, lane, starts) for lane in lanes]
        )
    ]
    splitter = _make_splitter(runs, layouts, training.class_count, training.width)
    start_round_fn, histogram_fn, split_fn = map(
        SerialisedFunction, (_start_round, _compute_histograms, splitter)
    )
    trees_by_run: dict[int, RoundTrees] = {}
    try:
        for round_no in range(
            len(starts[runs[0].held_out].rounds),
            max(run.settings.round_count for run in runs),
        ):
            active_runs = {
                run_id: run
                for run_id, run in enumerate(runs)
                if round_no < run.settings.round_count
            }
            should_checkpoint = (round_no + 1) % CHECKPOINT_EVERY == 0
            cached_datasets.append(
                cached_datasets[-1].map(
                    partial(start_round_fn, round_no, active_runs, trees_by_run),
                    should_checkpoint,
                )
            )
            cell_counts = {
                run_id: len(layouts[run.held_out].bin)
                for run_id, run in active_runs.items()
            }
            trees_by_run = _grow_round(
                cached_datasets[-1],
                histogram_fn,
                partial(split_fn, round_no),
                cell_counts,
                training.class_count,
            )
            cached_datasets.pop(0).release()
            if should_checkpoint and training.row_count * len(runs) >= FREEING_ROWS:
                free_unused(training.spark)
            yield trees_by_run, cached_datasets[-1]
    finally:
        for dataset in cached_datasets:
            dataset.release()


def _group_runs(
    training: TrainingSet,
    runs: Sequence[_TrainingRun],
    cell_count: int,
    slot_count: int,
) -> list[dict[int, _TrainingRun]]:
    """Split the runs into enough lanes to keep each task within ``LANE_BYTES`` and fill ``slot_count`` task slots."""
    blocks = training.blocks
    class_count = training.class_count
    max_open_leaves = sum(
        min(class_count * 2 ** (run.settings.max_depth - 1), training.row_count)
        for run in runs
    )
    estimated_bytes = (
        12 * len(runs) * class_count * blocks.partition_rows
        + 16 * max_open_leaves * cell_count
    )
    lane_count = min(
        max(
            math.ceil(estimated_bytes / LANE_BYTES),
            slot_count // blocks.partition_count,
        ),
        len(runs),
    )
    return [
        {run_id: runs[run_id] for run_id in run_ids.tolist()}
        for run_ids in np.array_split(range(len(runs)), lane_count)
    ]


def _init_run_group(
    lane: dict[int, _TrainingRun], starts: dict[int | None, Model], block: Block
) -> list[tuple]:
    run_ids_by_fold = (
        list(run_ids)
        for _, run_ids in groupby(lane, key=lambda run_id: lane[run_id].held_out)
    )
    return [
        _BinnedBlock.of(
            block, starts[lane[run_ids[0]].held_out], lane[run_ids[0]], run_ids
        ).for_cache()
        for run_ids in run_ids_by_fold
    ]


def _start_round(
    round_no: int,
    runs: dict[int, _TrainingRun],
    grown: dict[int, RoundTrees],
    lane: list[tuple],
) -> list[tuple]:
    return [
        block.in_round(round_no, runs, grown).for_cache()
        for block in map(_BinnedBlock.from_cache, lane)
    ]


def _grow_round(
    dataset: BlockDataset,
    histogram_fn: Callable,
    split_fn: Callable,
    cell_counts: dict[int, int],
    class_count: int,
) -> dict[int, RoundTrees]:
    """Grow a round's trees in one pass per level: aggregate the open leaves' histograms, then pick each run's splits."""
    active_states, trees_by_run = (
        dict.fromkeys(cell_counts, GrowthState.roots(class_count)),
        {},
    )
    while active_states:
        result_bytes = 16 * sum(
            len(state.open_nodes) * cell_counts[run_id]
            for run_id, state in active_states.items()
        )
        state_arrays = {
            run_id: state.arrays() for run_id, state in active_states.items()
        }
        next_state_arrays = dataset.total_by_key(
            partial(histogram_fn, state_arrays),
            partial(split_fn, state_arrays),
            result_bytes,
        )
        next_states = {
            run_id: GrowthState.of(arrays)
            for run_id, arrays in next_state_arrays.items()
        }
        trees_by_run |= {run_id: state.trees for run_id, state in next_states.items()}
        active_states = {
            run_id: state
            for run_id, state in next_states.items()
            if len(state.open_nodes)
        }
    return trees_by_run


def _compute_histograms(
    growing: dict[int, Arrays], lane: list[tuple]
) -> dict[int, np.ndarray]:
    return {
        run_id: block.histograms(run_id, GrowthState.of(growing[run_id]))
        for block in map(_BinnedBlock.from_cache, lane)
        for run_id in block.gradients.keys() & growing.keys()
    }


def _make_splitter(
    runs: Sequence[_TrainingRun],
    cells: dict[int | None, HistogramLayout],
    class_count: int,
    width: int,
) -> Callable:
    def split_leaves(
        round_no: int, growing: dict[int, Arrays], run_id: int, histograms: np.ndarray
    ) -> Arrays:
        run = runs[run_id]
        settings = runs[run_id].settings
        state = GrowthState.of(growing[run_id])
        feature_mask = run.features(round_no, class_count, width)
        return state.deeper(
            histograms,
            cells[run.held_out],
            feature_mask,
            settings.max_depth,
            settings.learning_rate,
        ).arrays()

    return split_leaves


def _count_held_out_confusion(
    grown: dict[int, RoundTrees], lane: list[tuple]
) -> dict[int, np.ndarray]:
    """Return each run's confusion matrix for a block's held-out rows, after applying the latest trees."""
    counts = {}
    for block in map(_BinnedBlock.from_cache, lane):
        held_out_slice = slice(len(block.keys), None)
        for run_id in block.margins:
            margins = block.margins_with(run_id, grown[run_id])[:, held_out_slice]
            counts[run_id] = np.zeros((len(margins), len(margins)), np.int64)
            np.add.at(
                counts[run_id],
                (block.labels[held_out_slice], margins.argmax(axis=0)),
                1,
            )
    return counts
