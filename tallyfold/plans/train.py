"""Jobs that tune, fit, evaluate and save models. Rerunning a job overwrites its outputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyfold.functions.sql import quoted
from tallyfold.layout import Layout
from tallyfold.models import boosting, search
from tallyfold.models.classifier import MODEL_FAMILIES, Classifier, Settings
from tallyfold.models.ensemble import UNTUNED, Ensemble
from tallyfold.models.settings import Grid, expand_grid, require
from tallyfold.models.training import Examples, TrainingSet
from tallyfold.operators import metrics
from tallyfold.operators.encoding import Encoder, split_valid_rows
from tallyfold.operators.labels import Classes, get_first_occurrences
from tallyfold.operators.splitting import FOLD_COUNT, with_holdout
from tallyfold.operators.tables import append_by_name
from tallyfold.operators.voting import unpivot_predictions
from tallyfold.plans.prepare import load_examples, prepare_examples
from tallyfold.session import checkpoint, run_concurrently
from tallyfold.sources import files


class TuningResult(NamedTuple):
    """The best model from a grid search, its mean cross-validation score and its test set predictions."""

    classifier: Classifier
    cv_score: float
    predictions: DataFrame


def get_candidates(family: str, grid: Grid | None = None) -> list[Settings]:
    """Expand ``grid`` into hyperparameter candidates, defaulting to the model family's full grid."""
    require(
        family in MODEL_FAMILIES, f"family must be one of {', '.join(MODEL_FAMILIES)}"
    )
    return expand_grid(
        MODEL_FAMILIES[family].Settings,
        MODEL_FAMILIES[family].GRID if grid is None else grid,
    )


def train_model(
    df: DataFrame,
    layout: Layout,
    family: str,
    model_folder: str,
    output_folder: str,
    grid: Grid | None = None,
    metric: str = "precision",
) -> TuningResult:
    """Run :func:`prepare_examples` on a labelled table, then :func:`tune`. Both write to ``output_folder``."""
    candidates = get_candidates(family, grid)
    dataset = prepare_examples(df, layout, output_folder)
    with dataset.training(FOLD_COUNT) as training_set:
        return tune(
            dataset, training_set, candidates, model_folder, output_folder, metric
        )


def train_prepared(
    spark: SparkSession,
    prepared_folder: str,
    family: str,
    model_folder: str,
    output_folder: str,
    grid: Grid | None = None,
    metric: str = "precision",
) -> TuningResult:
    """Train like :func:`train_model`, using only a preparation job's output, which is left unmodified."""
    candidates = get_candidates(family, grid)
    dataset = load_examples(spark, prepared_folder, output_folder)
    with dataset.training(FOLD_COUNT) as training_set:
        return tune(
            dataset, training_set, candidates, model_folder, output_folder, metric
        )


def fit_prepared(
    spark: SparkSession, prepared_folder: str, settings: Settings, model_folder: str
) -> None:
    """Fit and save one model on the training split of a prepared dataset, without hyperparameter tuning."""
    dataset = load_examples(spark, prepared_folder, model_folder)
    with dataset.training() as training_set:
        Classifier.fit(dataset, training_set, settings).save(spark, model_folder)


def tune(
    dataset: Examples,
    training_set: TrainingSet,
    candidates: Sequence[Settings],
    model_folder: str,
    output_folder: str,
    metric: str = "precision",
) -> TuningResult:
    """Cross-validate the candidates, refit the best on the full training set, evaluate it on the test set and save it.

    Writes ``fold_scores``, ``best.json``, ``predictions``, ``report`` and ``confusion`` to ``output_folder``.
    """
    require(
        metric in metrics.METRICS, f"metric must be one of {', '.join(metrics.METRICS)}"
    )
    scores_df = files.materialize_parquet(
        search.fold_scores(training_set, candidates), f"{output_folder}/fold_scores"
    )
    best_index, cv_score = search.best_candidate(scores_df, metric)
    summary = {
        "candidate_no": best_index,
        "settings": asdict(candidates[best_index]),
        "metric": metric,
        "cv_score": cv_score,
    }
    files.write_json(training_set.spark, f"{output_folder}/best.json", summary)
    classifier = Classifier.fit(dataset, training_set, candidates[best_index])

    def evaluate_on_test_set() -> DataFrame:
        scored_df = classifier.evaluate(dataset.test).select(
            "row_id", "actual", "predicted"
        )
        predictions_df = files.materialize_parquet(
            scored_df, f"{output_folder}/predictions"
        )
        write_evaluation(predictions_df, output_folder)
        return predictions_df

    predictions_df, _ = run_concurrently(
        training_set.spark,
        evaluate_on_test_set,
        lambda: classifier.save(training_set.spark, model_folder),
    )
    return TuningResult(classifier, cv_score, predictions_df)


def write_evaluation(
    predictions_df: DataFrame, output_folder: str, group_by: Sequence[str] = ()
) -> None:
    """Write the per-class ``report`` and the ``confusion`` matrix, including class names and zero counts."""
    counts_df = checkpoint(metrics.confusion_counts(predictions_df, group_by)).coalesce(
        1
    )
    run_concurrently(
        predictions_df.sparkSession,
        lambda: files.materialize_parquet(
            metrics.report(counts_df, group_by), f"{output_folder}/report"
        ),
        lambda: files.materialize_parquet(
            metrics.dense_confusion_matrix(counts_df, group_by),
            f"{output_folder}/confusion",
        ),
    )


def fit_model(
    df: DataFrame, layout: Layout, settings: Settings, **options
) -> tuple[Classifier, Examples]:
    """Fit one model on the training split of a labelled table, without hyperparameter tuning."""
    dataset = Examples.from_table(df, layout)
    with dataset.training() as training_set:
        return Classifier.fit(dataset, training_set, settings, **options), dataset


def boost_with_curve(
    df: DataFrame,
    layout: Layout,
    settings: boosting.Settings,
    model_folder: str,
    output_folder: str,
) -> DataFrame:
    """Fit and save a boosting model and write its loss ``curve``.

    Long runs can resume from the ``progress`` checkpoints in ``output_folder``.
    """
    dataset = Examples.from_table(df, layout)
    with dataset.training() as training_set:
        model = boosting.fit_with_checkpoints(
            training_set, settings, f"{output_folder}/progress"
        )
    Classifier(settings, dataset.encoder, dataset.classes, model).save(
        df.sparkSession, model_folder
    )
    return files.materialize_parquet(
        boosting.compute_loss_curve(model, dataset.rows), f"{output_folder}/curve"
    )


def fit_ensemble(
    df: DataFrame, layout: Layout, settings: Mapping[str, Settings] = UNTUNED
) -> tuple[Ensemble, Examples]:
    """Fit one model per family on the training split of a labelled table, without hyperparameter tuning."""
    dataset, tie_break_order = run_concurrently(
        df.sparkSession,
        lambda: Examples.from_table(df, layout),
        lambda: get_first_occurrences(df, layout.target, layout.id),
    )
    return Ensemble.fit(dataset, list(tie_break_order), settings), dataset


def evaluate_ensemble(
    ensemble: Ensemble, dataset: Examples, output_folder: str
) -> DataFrame:
    """Write the test set predictions, report and confusion matrix for each model and for the ensemble."""
    scored_df = ensemble.answer(dataset.test).withColumn(
        "actual", dataset.classes.name("label")
    )
    votes_df = files.materialize_parquet(
        scored_df.select("row_id", "actual", *ensemble.answer_columns),
        f"{output_folder}/predictions",
    )
    unpivoted_df = unpivot_predictions(
        votes_df.withColumnRenamed("predicted", "winner"),
        "actual",
        weights=ensemble.weights,
    )
    write_evaluation(unpivoted_df, output_folder, ["scorer"])
    return votes_df


def retrain(
    base_df: DataFrame,
    layout: Layout,
    batch_df: DataFrame,
    batch_id_column: str,
    settings: Settings,
    model_folder: str,
    **options,
) -> DataFrame:
    """Retrain with a labelled batch appended, refitting the encoders and scaler, and overwrite the saved model.

    The test set is drawn only from ``base_df``, so the new model is evaluated on the same rows as the old one.
    Returns the test rows with their id, ``actual``, ``predicted``, ``answer`` and the ``train_rows`` count.
    """
    spark = base_df.sparkSession
    data_columns = [quoted(name) for name in (layout.target, *layout.features)]
    valid_base_df, valid_batch_df = (
        split_valid_rows(df, layout.numerics, layout.target)[0]
        for df in (base_df, batch_df)
    )
    combined_df = append_by_name(
        with_holdout(valid_base_df, layout.id).select(
            quoted(layout.id), "is_test", *data_columns
        ),
        layout.id,
        valid_batch_df.select(
            col(quoted(batch_id_column)).alias("_batch_id"),
            lit(False).alias("is_test"),
            *data_columns,
        ),
        "_batch_id",
    )
    encoder, label_encoder = run_concurrently(
        spark,
        lambda: Encoder.fit(combined_df, layout),
        lambda: Classes.fit(combined_df, layout.target),
    )
    dataset = Examples.from_split(
        combined_df, replace(layout, id="row_no"), encoder, label_encoder
    )
    with dataset.training() as training_set:
        classifier = Classifier.fit(dataset, training_set, settings, **options)
    classifier.save(spark, model_folder)
    return classifier.answer(
        classifier.encode(combined_df.where("is_test"), layout.id)
    ).selectExpr(
        quoted(layout.id),
        f"{quoted(layout.target)} AS actual",
        "predicted",
        "answer",
        f"{training_set.row_count}L AS train_rows",
    )
