"""Column roles and schema validation for labelled tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql.types import BooleanType, NumericType, StructType


@dataclass(frozen=True)
class Layout:
    """Names of the unique integer id, the target and the features in table order; ``numerics`` lists the numeric features."""

    id: str
    target: str
    features: tuple[str, ...]
    numerics: tuple[str, ...]

    def __post_init__(self) -> None:
        reject_reserved_columns(
            (self.id, self.target, *self.features), ("features", "is_test")
        )

    @property
    def categoricals(self) -> tuple[str, ...]:
        return tuple(name for name in self.features if name not in self.numerics)

    @classmethod
    def from_schema(
        cls,
        schema: StructType,
        id_column: str,
        target: str,
        feature_columns: Sequence[str] | None = None,
    ) -> Layout:
        """Infer column roles from their types. ``feature_columns`` defaults to all columns except the id and target."""
        features = tuple(
            feature_columns
            or (name for name in schema.names if name not in (id_column, target))
        )
        require_columns(schema, [id_column, target, *features])
        numerics = tuple(
            name
            for name in features
            if isinstance(schema[name].dataType, (NumericType, BooleanType))
        )
        return cls(id_column, target, features, numerics)


def require_columns(schema: StructType, names: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from the schema."""
    missing = [name for name in names if name not in schema.names]
    if missing:
        raise ValueError(f"the table lacks these columns: {', '.join(missing)}")


def reject_reserved_columns(names: Iterable[str], reserved: Collection[str]) -> None:
    """Raise a ``ValueError`` for reserved names, so internal columns cannot silently overwrite input columns."""
    conflicts = [name for name in names if name.lower() in reserved]
    if conflicts:
        raise ValueError(
            f"rename these columns, whose names are reserved: {', '.join(conflicts)}"
        )
