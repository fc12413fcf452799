"""Upsert partner referrals into the labelled table, handling late-arriving and corrected labels.

Label records have the columns ``referral_id``, ``class_code`` and ``labelled_at``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyfold.functions.numbers import nan_to_null
from tallyfold.functions.sql import literal, quoted
from tallyfold.layout import Layout
from tallyfold.operators.labels import Classes
from tallyfold.operators.tables import latest_per_key
from tallyfold.session import run_concurrently
from tallyfold.sources.commits import CommitFolder

# Sort columns that determine the latest label for each referral.
LABEL_ORDER = ("labelled_at", "class_code")


def label_referrals(
    referrals_df: DataFrame, labels_df: DataFrame, label_encoder: Classes, target: str
) -> DataFrame:
    """Inner join each referral to its latest label with a known class code, decoded into ``target``."""
    valid_labels_df = labels_df.where(label_encoder.name("class_code").isNotNull())
    latest_labels_df = latest_per_key(valid_labels_df, ["referral_id"], LABEL_ORDER)
    return referrals_df.join(latest_labels_df, "referral_id").withColumn(
        target, label_encoder.name("class_code")
    )


class LabelledStore:
    """A labelled table stored in a folder as an initial snapshot plus the referrals upserted by each merge.

    A merge only writes labels that are newer than the stored ones, so it is idempotent and batches can arrive out of
    order. The initial snapshot is never rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: Layout):
        self._layout = layout
        self._start, self._changes, self._ignored = (
            CommitFolder(spark, f"{folder}/{name}")
            for name in ("start", "referrals", "ignored_labels")
        )

    def start_from(self, snapshot_df: DataFrame, origin: str) -> None:
        """Write the initial snapshot if it does not already exist."""
        if not self._start.numbers():
            self._start.append(
                snapshot_df.selectExpr(*self._stored_columns(origin, self._layout.id))
            )

    @cached_property
    def classes(self) -> Classes:
        """The label encoder that defines the class codes, fitted on the initial snapshot."""
        return Classes.fit(self._start.read(), self._layout.target)

    def merge(self, referrals_df: DataFrame, labels_df: DataFrame) -> None:
        """Upsert newly labelled and corrected referrals, and quarantine invalid labels."""
        changes_df = label_referrals(
            referrals_df, labels_df, self.classes, self._layout.target
        ).selectExpr(
            *self._stored_columns("referrals", "referral_id"),
            f"struct({', '.join(LABEL_ORDER)}) AS label",
        )
        if self._changes.numbers():
            stored_df = self._changes.current(["source_id"]).selectExpr(
                "source_id", "label AS stored_label"
            )
            changes_df = changes_df.join(stored_df, "source_id", "left").where(
                "stored_label IS NULL OR label > stored_label"
            )
        invalid_df = self._unusable(referrals_df, labels_df)
        invalid_df = (
            invalid_df.subtract(self.ignored_labels())
            if self._ignored.numbers()
            else invalid_df.distinct()
        )
        run_concurrently(
            labels_df.sparkSession,
            lambda: self._changes.append(changes_df.drop("stored_label")),
            lambda: self._ignored.append(invalid_df),
        )
        self._changes.compact_if_due(["source_id"])
        self._ignored.compact_if_due()

    def read(self) -> DataFrame:
        """Return the current table, keyed by ``origin`` and ``source_id``."""
        if not self._changes.numbers():
            return self._start.read()
        return self._start.read().unionByName(
            self._changes.current(["source_id"]).drop("label")
        )

    def ignored_labels(self) -> DataFrame:
        """Return the distinct quarantined labels, each with its rejection ``reason``."""
        return self._ignored.read()

    def _stored_columns(self, origin: str, id_column: str) -> list[str]:
        layout = self._layout
        feature_exprs = (
            (
                f"{nan_to_null(quoted(name))} AS {quoted(name)}"
                if name in layout.numerics
                else quoted(name)
            )
            for name in layout.features
        )
        return [
            f"{literal(origin)} AS origin",
            f"{quoted(id_column)} AS source_id",
            quoted(layout.target),
            *feature_exprs,
        ]

    def _unusable(self, referrals_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        reason = (
            when(col("class_code").isNull(), "no code")
            .when(self.classes.name("class_code").isNull(), "unknown code")
            .when(col("has_referral").isNull(), "no such referral")
        )
        joined_df = labels_df.join(
            referrals_df.select("referral_id", lit(True).alias("has_referral")),
            "referral_id",
            "left",
        )
        return joined_df.select(*labels_df.columns, reason.alias("reason")).where(
            "reason IS NOT NULL"
        )
