"""Tests for batch job outputs, reruns, restarts and CLI entry points."""

import csv
import json
from dataclasses import replace
from types import SimpleNamespace

import pytest

from tallyfold import cli, session
from tallyfold.models import knn
from tallyfold.models.classifier import Classifier
from tallyfold.operators.tables import calendar_months
from tallyfold.patients import PATIENTS
from tallyfold.plans.merge import LabelledStore
from tallyfold.queries import inputs, tables_sql
from tests.support import assert_same_table, collect_sorted_rows, run_sql

SMALL_GRIDS = {
    "knn": {"k": [5]},
    "logistic": {"c_value": [0.01]},
    "forest": {"tree_count": [4]},
    "svm": {"c_value": [0.001]},
    "boosting": {"round_count": [2]},
}


def run_cli_job(job, **options):
    cli.main(
        [
            job,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_training_writes_all_outputs_and_retraining_replaces_the_model(
    spark, small_folder, tmp_path
):
    table_path = inputs.table_path(small_folder, "patient_records")
    model_dir = tmp_path / "model"
    output_dir = tmp_path / "output"
    for k_values in ([1], [3, 9]):
        (tmp_path / "grid.json").write_text(json.dumps({"k": k_values}))
        run_cli_job(
            "train-model",
            table=table_path,
            family="knn",
            model=model_dir,
            output=output_dir,
            grid=tmp_path / "grid.json",
        )
    outputs = {
        path.name: spark.read.parquet(str(path))
        for path in output_dir.iterdir()
        if path.is_dir()
    }
    test_count = outputs["prepared"].where("is_test").count()
    assert (
        outputs["prepared"].count() + outputs["set_aside"].count()
        == spark.read.parquet(table_path).count()
    )
    assert (
        outputs["fold_scores"].count() == 10
        and outputs["predictions"].count() == test_count
    )
    assert collect_sorted_rows(outputs["confusion"], "sum(case_count)") == [
        (test_count,)
    ]
    assert collect_sorted_rows(
        outputs["report"].where("row_kind = 'macro'"), "support"
    ) == [(test_count,)]

    original = Classifier.load(spark, str(model_dir))
    referrals_path, labels_path = (
        inputs.table_path(small_folder, name)
        for name in ("referrals", "referral_labels")
    )
    run_cli_job(
        "retrain",
        table=table_path,
        referrals=referrals_path,
        labels=labels_path,
        model=model_dir,
        output=output_dir,
    )
    retrained = Classifier.load(spark, str(model_dir))
    assert (
        retrained.settings == original.settings
        and retrained.model.row_count > original.model.row_count
    )
    assert len(retrained.encoder.features) > len(original.encoder.features)
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "confusion")), "sum(case_count)"
    ) == [(test_count,)]


def test_each_form_is_written_to_exactly_one_output_after_rerun(
    spark, small_folder, tmp_path
):
    forms_path, rules_path = (
        inputs.table_path(small_folder, name) for name in ("submissions", "form_fields")
    )
    for _ in range(2):
        run_cli_job(
            "validate-forms", forms=forms_path, rules=rules_path, output=tmp_path
        )
    ids = [
        collect_sorted_rows(spark.read.parquet(str(tmp_path / name)), "submission_id")
        for name in ("accepted", "rejected")
    ]
    assert sorted(ids[0] + ids[1]) == collect_sorted_rows(
        spark.read.parquet(forms_path).select("submission_id").distinct()
    )


def test_merge_handles_out_of_order_duplicate_and_interrupted_batches(
    spark, small_folder, tmp_path
):
    referrals_df, labels_df = (
        inputs.read_table(spark, small_folder, name)
        for name in ("referrals", "referral_labels")
    )
    months = calendar_months(labels_df, "labelled_at")
    for batch_index, month in enumerate([months[1], *reversed(months), months[0]]):
        store = LabelledStore(spark, str(tmp_path), PATIENTS)
        store.start_from(inputs.patient_records(spark, small_folder), "patient_records")
        store.merge(referrals_df, labels_df.where(month.begun & month.not_over))
        if batch_index == 0:
            (tmp_path / "referrals" / "commit=0" / "_SUCCESS").unlink()
    assert_same_table(
        store.read().toArrow(), run_sql(small_folder, tables_sql.MERGE_REFERRALS)
    )
    assert set(collect_sorted_rows(store.ignored_labels(), "reason")) == {
        ("no code",),
        ("unknown code",),
        ("no such referral",),
    }
    ignored_df = spark.read.parquet(str(tmp_path / "ignored_labels")).drop("commit")
    assert ignored_df.count() == ignored_df.distinct().count()


@pytest.mark.slow
def test_remaining_cli_commands_write_outputs(spark, small_folder, tmp_path):
    def input_path(name):
        return inputs.table_path(small_folder, name)

    table_options = {"table": input_path("patient_records")}
    model_options = {"model": tmp_path / "models"}
    form_options = {"rules": input_path("form_fields"), **model_options}
    run_cli_job(
        "fit-ensemble", output=tmp_path / "holdout", **table_options, **model_options
    )
    run_cli_job(
        "check-numeric", id_column="record_id", columns="age,bmi", **table_options
    )
    jobs = {
        "export-csv": table_options,
        "search-grid": {"family": "knn", **table_options},
        "boost": {"model": tmp_path / "boosted", **table_options},
        "score-forms": {"forms": input_path("submissions"), **form_options},
        "score-new-forms": {
            "forms": input_path("submissions"),
            "run_name": "first",
            **form_options,
        },
        "merge-labels": {
            "referrals": input_path("referrals"),
            "labels": input_path("referral_labels"),
            **table_options,
        },
        "stream-lines": {"source": input_path("intake_lines")},
        "stream-forms": {"source": input_path("submissions"), **form_options},
        "stream-messages": {"source": input_path("request_messages"), **form_options},
        "stream-winners": {"source": input_path("model_votes"), **table_options},
        "stream-confusion": {
            "source": input_path("model_votes"),
            "outcomes": input_path("case_outcomes"),
            **table_options,
        },
        "stream-categories": {"source": input_path("patient_records")},
        "stream-scaling": {"source": input_path("patient_records")},
    }
    for job, options in jobs.items():
        checkpoint_options = (
            {"progress": tmp_path / f"{job}-progress"} if "source" in options else {}
        )
        run_cli_job(job, output=tmp_path / job, **options, **checkpoint_options)
        assert any((tmp_path / job).rglob("part-*")), job


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
