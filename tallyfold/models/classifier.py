"""A fitted model bundled with the encoders needed to score raw rows, with support for saving and loading."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from types import ModuleType
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfold.functions.sql import quoted
from tallyfold.layout import reject_reserved_columns
from tallyfold.models import boosting, forest, knn, logistic, svm
from tallyfold.models.training import Examples, TrainingSet
from tallyfold.operators.encoding import Encoder
from tallyfold.operators.labels import Classes
from tallyfold.sources import files

# A family is a module with Settings, GRID, Model, fit(training, settings) and cross_validate(training, candidates).
MODEL_FAMILIES: dict[str, ModuleType] = {
    "knn": knn,
    "logistic": logistic,
    "forest": forest,
    "svm": svm,
    "boosting": boosting,
}
WORKING_COLUMNS = ("row_id", "features", "neighbours", "answer", "predicted")

Settings = (
    knn.Settings
    | logistic.Settings
    | forest.Settings
    | svm.Settings
    | boosting.Settings
)


class Model(Protocol):
    def predict(self, rows: DataFrame) -> DataFrame:
        """Add an ``answer`` struct whose ``code`` is the predicted class. Needs ``features`` and a unique ``row_id``."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model in the format expected by its family's ``Model.load``."""


class ModelNotFoundError(FileNotFoundError):
    """Raised when a directory does not contain a fully saved model."""


def get_model_family(settings: Settings) -> str:
    return next(
        name
        for name, family in MODEL_FAMILIES.items()
        if isinstance(settings, family.Settings)
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted model with its feature and label encoders.

    Column roles, categories, feature order and class names are fixed at fit time; scoring never reads training data.
    """

    settings: Settings
    encoder: Encoder
    classes: Classes
    model: Model

    @classmethod
    def fit(
        cls, dataset: Examples, training: TrainingSet, settings: Settings, **options
    ) -> Classifier:
        """Fit on the full training set, forwarding ``options`` to the model family's ``fit``."""
        model = MODEL_FAMILIES[get_model_family(settings)].fit(
            training, settings, **options
        )
        return cls(settings, dataset.encoder, dataset.classes, model)

    def encode(self, df: DataFrame, id_column: str) -> DataFrame:
        """Add ``row_id`` and ``features`` columns to raw rows. IDs must be unique and numeric values finite."""
        return self.encoder.encode(df).withColumn(
            "row_id", col(quoted(id_column)).cast("bigint")
        )

    def answer(self, encoded_df: DataFrame) -> DataFrame:
        """Score encoded rows, adding the class name as ``predicted`` and the full model output as ``answer``."""
        return self.model.predict(encoded_df).withColumn(
            "predicted", self.classes.name("answer.code")
        )

    def predict(self, df: DataFrame, id_column: str) -> DataFrame:
        """Score raw rows, adding the class name as ``predicted``."""
        reject_reserved_columns(set(df.columns) - {id_column}, WORKING_COLUMNS)
        return self.answer(self.encode(df, id_column)).select(
            *map(quoted, df.columns), "predicted"
        )

    def evaluate(self, labelled_df: DataFrame) -> DataFrame:
        """Like :meth:`answer`, but also add the class name of each row's ``label`` as ``actual``."""
        return self.answer(labelled_df).withColumn("actual", self.classes.name("label"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, replacing the current one.

        Saves alternate between two subdirectories (slots), and ``model.json`` is written last to point to the current
        one. The previous model therefore remains usable during the write, or if the write fails.
        """
        slot = get_other_slot(get_current_slot(spark, folder))
        self.save_to_slot(spark, folder, slot)
        set_current_slot(spark, folder, slot)

    def save_to_slot(self, spark: SparkSession, folder: str, slot: str) -> None:
        """Write the model to ``slot`` without making it the current slot."""
        files.clear_marker(spark, f"{folder}/{slot}/description.json")
        self.model.save(spark, f"{folder}/{slot}")
        metadata = {
            "family": get_model_family(self.settings),
            "settings": asdict(self.settings),
            "classes": self.classes.names,
            "encoder": asdict(self.encoder),
        }
        files.write_json(spark, f"{folder}/{slot}/description.json", metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, slot: str | None = None
    ) -> Classifier:
        """Load the model from ``slot``, defaulting to the current slot."""
        slot = slot or get_current_slot(spark, folder)
        metadata = slot and files.read_marker(
            spark, f"{folder}/{slot}/description.json"
        )
        if metadata is None:
            raise ModelNotFoundError(f"no saved model in {folder}")
        family = MODEL_FAMILIES[metadata["family"]]
        settings = family.Settings(**metadata["settings"])
        model = family.Model.load(spark, f"{folder}/{slot}", settings)
        return cls(
            settings,
            Encoder(**metadata["encoder"]),
            Classes(metadata["classes"]),
            model,
        )


def get_current_slot(spark: SparkSession, folder: str) -> str | None:
    return (files.read_marker(spark, f"{folder}/model.json") or {}).get("slot")


def get_other_slot(slot: str | None) -> str:
    return "second" if slot == "first" else "first"


def set_current_slot(spark: SparkSession, folder: str, slot: str) -> None:
    files.write_json(spark, f"{folder}/model.json", {"slot": slot})
