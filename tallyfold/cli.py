"""Command-line entry points: ``python -m tallyfold <job> --help``.

Each job is a function below. Its docstring is the help text, and its parameters are the options.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfold.layout import Layout
from tallyfold.models import boosting, search
from tallyfold.models.classifier import Classifier
from tallyfold.models.training import Examples
from tallyfold.operators import metrics, profiling
from tallyfold.operators.labels import Classes, get_first_occurrences
from tallyfold.operators.splitting import FOLD_COUNT
from tallyfold.operators.validation import Form
from tallyfold.patients import INTAKE_COLUMNS, PATIENTS
from tallyfold.plans import merge, prepare, score, train, workflow
from tallyfold.session import build_session
from tallyfold.sources import csv_export, csv_lines, files
from tallyfold.sources.json_requests import MESSAGES_SCHEMA
from tallyfold.streaming import ingest, requests, statistics, votes
from tallyfold.streaming.runner import Run, read_stream

ID, TARGET = PATIENTS.id, PATIENTS.target


def _load_labelled_table(
    spark: SparkSession, path: str, id_column: str, target: str
) -> tuple[DataFrame, Layout]:
    df = files.load(spark, path)
    return df, Layout.from_schema(df.schema, id_column, target)


def _load_form(spark: SparkSession, rules: str) -> Form:
    return Form.from_table(files.load(spark, rules))


def _read_optional_json(spark: SparkSession, path: str | None) -> dict | list | None:
    return files.read_json(spark, path) if path else None


def _load_tie_break_order(
    spark: SparkSession, table: str, id_column: str, target: str
) -> list:
    return list(get_first_occurrences(files.load(spark, table), target, id_column))


def _show_tuning_results(spark: SparkSession, output: str) -> None:
    print(files.read_json(spark, f"{output}/best.json"))
    report_df = files.load(spark, f"{output}/report")
    report_df = report_df.orderBy(
        report_df.row_kind != "class", "row_kind", "class_name"
    )
    for df in (
        report_df,
        metrics.pivot_confusion_matrix(files.load(spark, f"{output}/confusion")),
    ):
        df.show(df.count(), truncate=False)


def import_csv(
    spark: SparkSession, csv_folder: str, output: str, columns: str | None = None
) -> None:
    """Import a folder of CSV files as a Parquet table with an inferred schema and a row_no id column."""
    prepare.import_csv(
        csv_lines.read_lines(spark, csv_folder), output, columns and columns.split(",")
    )


def prepare_csv(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    target: str = "Target",
    columns: str | None = None,
) -> None:
    """Convert a folder of labelled CSV files into the prepared, one-hot encoded CSV table."""
    prepare.prepare_csv(
        csv_lines.read_lines(spark, csv_folder),
        output,
        target,
        columns and columns.split(","),
    )


def prepare_imported(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    target: str = "Target",
    leave_out: str | None = None,
) -> None:
    """Like prepare-csv, but use inferred types, so boolean columns are treated as numeric."""
    lines_df = csv_lines.read_lines(spark, csv_folder)
    prepare.prepare_imported(
        lines_df, output, target, leave_out.split(",") if leave_out else ()
    )


def export_csv(spark: SparkSession, table: str, output: str) -> None:
    """Export a Parquet table as CSV, overwriting any previous export."""
    csv_export.write_csv(files.load(spark, table), output)


def check_numeric(
    spark: SparkSession, table: str, id_column: str, columns: str
) -> None:
    """Fail if any of the comma-separated string columns contains a non-numeric value."""
    profiling.check_numeric(
        files.load(spark, table), id_column, columns.split(","), strict=True
    )


def validate_forms(spark: SparkSession, forms: str, rules: str, output: str) -> None:
    """Split forms into a typed table of valid rows and a table of rejected rows with reasons."""
    score.validate_forms(files.load(spark, forms), _load_form(spark, rules), output)


def train_model(
    spark: SparkSession,
    table: str,
    family: str,
    model: str,
    output: str,
    grid: str | None = None,
    metric: str = "precision",
    id_column: str = ID,
    target: str = TARGET,
) -> None:
    """Tune, refit, evaluate and save one model family: knn, logistic, forest, svm or boosting."""
    df, layout = _load_labelled_table(spark, table, id_column, target)
    train.train_model(
        df, layout, family, model, output, _read_optional_json(spark, grid), metric
    )
    _show_tuning_results(spark, output)


def train_prepared(
    spark: SparkSession,
    prepared: str,
    family: str,
    model: str,
    output: str,
    grid: str | None = None,
    metric: str = "precision",
) -> None:
    """Like train-model, but read from a folder of prepared data."""
    train.train_prepared(
        spark, prepared, family, model, output, _read_optional_json(spark, grid), metric
    )
    _show_tuning_results(spark, output)


def search_grid(
    spark: SparkSession,
    table: str,
    family: str,
    output: str,
    grid: str | None = None,
    id_column: str = ID,
    target: str = TARGET,
) -> None:
    """Run a cross-validated grid search, resuming any earlier run with the same output folder."""
    candidates = train.get_candidates(family, _read_optional_json(spark, grid))
    with Examples.from_table(
        *_load_labelled_table(spark, table, id_column, target)
    ).training(FOLD_COUNT) as training:
        files.materialize_parquet(
            search.resumable_fold_scores(training, candidates, f"{output}/progress"),
            f"{output}/fold_scores",
        )


def boost(
    spark: SparkSession,
    table: str,
    model: str,
    output: str,
    settings: str | None = None,
    id_column: str = ID,
    target: str = TARGET,
) -> None:
    """Train a single boosting model, resuming any interrupted run, and write its loss curve."""
    boosting_settings = boosting.Settings(**_read_optional_json(spark, settings) or {})
    train.boost_with_curve(
        *_load_labelled_table(spark, table, id_column, target),
        boosting_settings,
        model,
        output,
    )


def fit_ensemble(
    spark: SparkSession,
    table: str,
    model: str,
    output: str,
    id_column: str = ID,
    target: str = TARGET,
) -> None:
    """Fit and save all five model families without tuning, then evaluate each model and the voting ensemble."""
    ensemble, dataset = train.fit_ensemble(
        *_load_labelled_table(spark, table, id_column, target)
    )
    ensemble.save(spark, model)
    train.evaluate_ensemble(ensemble, dataset, output)


def combine_models(spark: SparkSession, prepared: str, model: str) -> None:
    """Build an ensemble from the five models saved in <model>/<family>."""
    score.combine_models(spark, model, prepared)


def score_forms(
    spark: SparkSession, forms: str, rules: str, model: str, output: str
) -> None:
    """Validate forms and score them with a saved ensemble or model."""
    score.score_forms(files.load(spark, forms), _load_form(spark, rules), model, output)


def score_new_forms(
    spark: SparkSession, forms: str, rules: str, model: str, output: str, run_name: str
) -> None:
    """Incrementally score unprocessed forms and append them to a results table."""
    scorer = score.load_scorer(spark, model)
    score.score_unanswered(
        files.load(spark, forms), _load_form(spark, rules), scorer, output, run_name
    )


def score_table(
    spark: SparkSession, table: str, id_column: str, model: str, output: str
) -> None:
    """Score an unlabelled table with a saved ensemble or model."""
    score.score_table(files.load(spark, table), id_column, model, output)


def merge_labels(
    spark: SparkSession, table: str, referrals: str, labels: str, output: str
) -> None:
    """Merge a batch of referral labels into the stored labelled table, which is initialised from --table."""
    store = merge.LabelledStore(spark, output, PATIENTS)
    store.start_from(files.load(spark, table), "patient_records")
    store.merge(files.load(spark, referrals), files.load(spark, labels))


def retrain(
    spark: SparkSession,
    table: str,
    referrals: str,
    labels: str,
    model: str,
    output: str,
) -> None:
    """Retrain and overwrite a saved model, using its existing settings on the table plus the labelled referrals."""
    df = files.load(spark, table)
    settings = Classifier.load(spark, model).settings
    encoder = Classes.fit(df, TARGET)
    batch = merge.label_referrals(
        files.load(spark, referrals), files.load(spark, labels), encoder, TARGET
    )
    train.write_evaluation(
        train.retrain(df, PATIENTS, batch, "referral_id", settings, model), output
    )


def run_workflow(
    spark: SparkSession,
    csv_folder: str,
    forms: str,
    rules: str,
    output: str,
    grids: str | None = None,
) -> None:
    """Prepare CSV files, tune five models and score forms, skipping completed stages."""
    lines_df = csv_lines.read_lines(spark, csv_folder)
    workflow.run_workflow(
        lines_df,
        files.load(spark, forms),
        _load_form(spark, rules),
        output,
        _read_optional_json(spark, grids),
    )


def stream_lines(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    interval: str | None = None,
) -> None:
    """Append incoming CSV lines to a typed table."""
    lines_df = read_stream(spark, source, csv_lines.LINES_SCHEMA)
    ingest.ingest_lines(
        lines_df, INTAKE_COLUMNS, PATIENTS.numerics, output, Run(progress, interval)
    ).awaitTermination()


def stream_forms(
    spark: SparkSession,
    source: str,
    rules: str,
    output: str,
    progress: str,
    model: str | None = None,
    interval: str | None = None,
) -> None:
    """Validate incoming forms and score them if a model is provided."""
    form = _load_form(spark, rules)
    forms_df = read_stream(spark, source, requests.forms_schema(form))
    requests.route_forms(
        forms_df, form, output, Run(progress, interval), model
    ).awaitTermination()


def stream_messages(
    spark: SparkSession,
    source: str,
    rules: str,
    output: str,
    progress: str,
    model: str | None = None,
    interval: str | None = None,
) -> None:
    """Validate incoming JSON requests and score them if a model is provided."""
    messages_df = read_stream(spark, source, MESSAGES_SCHEMA)
    requests.route_messages(
        messages_df, _load_form(spark, rules), output, Run(progress, interval), model
    ).awaitTermination()


def stream_winners(
    spark: SparkSession,
    source: str,
    table: str,
    output: str,
    progress: str,
    interval: str | None = None,
) -> None:
    """Update the winning class for each case as votes arrive."""
    votes_df = read_stream(spark, source, votes.VOTES_SCHEMA)
    tie_break_order = _load_tie_break_order(spark, table, ID, TARGET)
    votes.track_winners(
        votes_df,
        tie_break_order,
        output,
        Run(progress, interval).sized_for(spark, source),
    ).awaitTermination()


def stream_confusion(
    spark: SparkSession,
    source: str,
    outcomes: str,
    table: str,
    output: str,
    progress: str,
    interval: str | None = None,
) -> None:
    """Update the ensemble's confusion matrix counts as votes and confirmed diagnoses arrive."""
    votes_df = read_stream(spark, source, votes.VOTES_SCHEMA)
    tie_break_order = _load_tie_break_order(spark, table, ID, TARGET)
    outcomes_df = read_stream(spark, outcomes, votes.OUTCOMES_SCHEMA)
    stream_config = Run(progress, interval).sized_for(spark, source, outcomes)
    votes.track_confusion(
        votes_df, outcomes_df, tie_break_order, output, stream_config
    ).awaitTermination()


def stream_categories(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    interval: str | None = None,
) -> None:
    """Update the class and category dictionaries as patient records arrive."""
    records_df = read_stream(spark, source, statistics.records_schema(PATIENTS))
    statistics.track_categories(
        records_df, PATIENTS, output, Run(progress, interval)
    ).awaitTermination()


def stream_scaling(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    interval: str | None = None,
) -> None:
    """Update each feature's mean and scale as patient records arrive."""
    records_df = read_stream(spark, source, statistics.records_schema(PATIENTS))
    statistics.track_scaling(
        records_df, PATIENTS, output, Run(progress, interval)
    ).awaitTermination()


JOBS = (
    import_csv,
    prepare_csv,
    prepare_imported,
    export_csv,
    check_numeric,
    validate_forms,
    train_model,
    train_prepared,
    search_grid,
    boost,
    fit_ensemble,
    combine_models,
    score_forms,
    score_new_forms,
    score_table,
    merge_labels,
    retrain,
    run_workflow,
    stream_lines,
    stream_forms,
    stream_messages,
    stream_winners,
    stream_confusion,
    stream_categories,
    stream_scaling,
)

OPTION_HELP = {
    "columns": "comma-separated column names; for CSV files they replace those in the header",
    "csv_folder": "folder of CSV files with headers",
    "family": "knn, logistic, forest, svm or boosting",
    "forms": "Parquet table of submitted forms",
    "grid": "JSON file with the values to try per setting, or a list of such grids; omit it for the full grid",
    "grids": "JSON file with a grid per family; a family that it omits searches its full grid",
    "id_column": "unique integer column",
    "interval": "time between batches, such as '30 seconds'; omit it to work off what has arrived and stop",
    "labels": "Parquet table of referral labels",
    "leave_out": "comma-separated columns that are no features",
    "metric": "macro metric that picks the best candidate: precision, recall or f1",
    "model": "folder of the saved model or ensemble",
    "outcomes": "folder in which Parquet files of confirmed diagnoses arrive",
    "output": "folder for the job's results",
    "prepared": "output folder of prepare-csv, prepare-imported or train-model",
    "progress": "folder in which the stream keeps its position and state",
    "referrals": "Parquet table of a partner's records",
    "rules": "Parquet table of the form's rules",
    "run_name": "name recorded with the rows that this run adds",
    "settings": "JSON file with boosting settings",
    "source": "folder in which Parquet files arrive",
    "table": "Parquet table",
    "target": "column that holds the class",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyfold", description="Tabular classification on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, param in list(inspect.signature(job).parameters.items())[1:]:
            required = param.default is param.empty
            help_text = OPTION_HELP[name] + (
                "" if required or param.default is None else " (default: %(default)s)"
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=param.default,
                help=help_text,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    options.pop("job")(build_session(), **options)
