"""One-hot encoding with a vocabulary that is fitted once and then applied as a plain projection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import IntegralType, NumericType, StringType, StructType

from tallyfold.functions.numbers import is_finite, to_number
from tallyfold.functions.sql import (
    array_of,
    literal,
    concat_names_where,
    index_of,
    quoted,
)
from tallyfold.layout import Layout, require_columns
from tallyfold.operators.bounded import collect_at_most, create_small_dataframe
from tallyfold.operators.profiling import cells, column_name

# Every category becomes a dense column. Higher cardinality indicates free text misclassified as categorical.
MAX_CATEGORIES = 100_000
# One comparison per indicator is fastest, but the generated code grows with the number of indicators.
_UNROLLED_CATEGORIES = 150


class Feature(NamedTuple):
    """Metadata for one encoded feature. ``category`` is None for numeric features and null indicators."""

    name: str
    column: str
    category: str | None


@dataclass(frozen=True)
class Encoder:
    """Feature encoder that outputs the numeric columns followed by one 0/1 indicator per category.

    Categories are matched exactly and sorted by code point (by value for numeric columns), with nulls last. No
    category is dropped, and unseen values are encoded as all zeros.
    """

    numerics: list[str]
    categories: dict[str, list[str | None]]

    @classmethod
    def fit(cls, rows: DataFrame, layout: Layout) -> Encoder:
        """Fit the vocabulary of every categorical column in a single scan."""
        columns = layout.categoricals
        distinct_values = collect_at_most(
            cells(rows, columns).distinct(), MAX_CATEGORIES, "categories"
        )
        sort_keys = [
            float if isinstance(rows.schema[column].dataType, NumericType) else str
            for column in columns
        ]
        categories: dict[str, list[str | None]] = {column: [] for column in columns}
        for column_no, value in distinct_values:
            categories[columns[column_no]].append(value)
        for values, sort_key in zip(categories.values(), sort_keys):
            values.sort(
                key=lambda value: (True,) if value is None else (False, sort_key(value))
            )
        return cls(list(layout.numerics), categories)

    @property
    def columns(self) -> list[str]:
        return [*self.numerics, *self.categories]

    @property
    def features(self) -> list[Feature]:
        indicators = [
            Feature(f"{column}_{'nan' if value is None else value}", column, value)
            for column, values in self.categories.items()
            for value in values
        ]
        return [Feature(column, column, None) for column in self.numerics] + indicators

    def feature_table(self, spark: SparkSession) -> DataFrame:
        """Return feature metadata by index. Names can collide, so features are always referenced by position."""
        rows = [(index, *feature) for index, feature in enumerate(self.features)]
        return create_small_dataframe(
            spark,
            rows,
            "feature_no int, feature_name string, column_name string, category string",
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add ``features``, an array of doubles. Input columns are resolved by name; missing ones raise an error."""
        require_columns(rows.schema, self.columns)
        numeric_exprs = [as_number(rows.schema, column) for column in self.numerics]
        if self._is_narrow:
            vector_expr = array_of(
                [
                    *numeric_exprs,
                    *(f"double({condition})" for condition in self._matches()),
                ],
                "double",
            )
        else:
            one_hot_exprs = (
                self._marks(column, "array_repeat", "0d", "1d")
                for column in self.categories
            )
            vector_expr = f"concat({array_of(numeric_exprs, 'double')}, {', '.join(one_hot_exprs)})"
        return rows.withColumn("features", expr(vector_expr))

    def indicator_text(self, off_value: str = "0", on_value: str = "1") -> str:
        """Build SQL that concatenates a row's indicators into a string, with one symbol per category."""
        if self._is_narrow:
            parts = [
                f"if({condition}, {literal(on_value)}, {literal(off_value)})"
                for condition in self._matches()
            ]
        else:
            parts = [
                self._marks(column, "repeat", literal(off_value), literal(on_value))
                for column in self.categories
            ]
        return f"concat({', '.join(parts)})"

    def unseen(self, rows: DataFrame, id_column: str) -> DataFrame:
        """Return the unseen categories in ``rows``, each with its row count and minimum id."""
        columns = list(self.categories)
        require_columns(rows.schema, columns)
        lookups_expr = array_of(
            f"struct(string({quoted(column)}) AS category, {self._place(column)} AS place)"
            for column in columns
        )
        return (
            rows.selectExpr(
                f"{quoted(id_column)} AS id",
                f"posexplode({lookups_expr}) AS (column_no, cell)",
            )
            .where("cell.place IS NULL")
            .groupBy("column_no", "cell.category")
            .agg(count("*").alias("row_count"), F.min("id").alias("first_id"))
            .selectExpr(column_name(columns), "category", "row_count", "first_id")
        )

    def _place(self, column: str) -> str:
        """Build SQL for a value's index in its column's vocabulary, or null if unseen."""
        values = self.categories[column]
        string_expr = f"string({quoted(column)})"
        if None in values:
            return f"if({string_expr} IS NULL, {len(values) - 1}, {index_of(values[:-1], string_expr)})"
        return index_of(values, string_expr)

    @property
    def _is_narrow(self) -> bool:
        return sum(map(len, self.categories.values())) <= _UNROLLED_CATEGORIES

    def _matches(self) -> list[str]:
        """Build one null-safe SQL equality condition per indicator."""
        return [
            f"string({quoted(column)}) <=> {literal(value)}"
            for column, values in self.categories.items()
            for value in values
        ]

    def _marks(self, column: str, repeat: str, off_value: str, on_value: str) -> str:
        """Build SQL that one-hot encodes a column as three runs (off, on, off) using the SQL function ``repeat``."""
        index = self._place(column)
        cardinality = len(self.categories[column])
        runs = f"{repeat}({off_value}, {index}), {repeat}({on_value}, 1), {repeat}({off_value}, {cardinality - 1} - {index})"
        return f"coalesce(concat({runs}), {repeat}({off_value}, {cardinality}))"


def as_number(schema: StructType, column: str) -> str:
    """Build SQL that converts a column to double, parsing it if it is a string."""
    is_string = isinstance(schema[column].dataType, StringType)
    return to_number(quoted(column)) if is_string else f"double({quoted(column)})"


def split_valid_rows(
    rows: DataFrame,
    numerics: Sequence[str],
    target: str | None = None,
    allow_infinite: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with valid numerics (and a non-null ``target``, if given) and rejected rows with a ``reason``."""
    schema = rows.schema
    checks = {target: f"{quoted(target)} IS NOT NULL"} if target else {}
    require_columns(schema, [*checks, *numerics])
    for column in numerics:
        numeric_expr = as_number(schema, column)
        if isinstance(schema[column].dataType, IntegralType):
            checks[column] = f"{quoted(column)} IS NOT NULL"
        else:
            checks[column] = (
                f"nanvl({numeric_expr}, NULL) IS NOT NULL"
                if allow_infinite
                else is_finite(numeric_expr)
            )
    is_valid = " AND ".join(checks.values()) or "true"
    invalid_columns = concat_names_where(
        {column: f"NOT ({check})" for column, check in checks.items()}, ", "
    )
    return rows.where(is_valid), rows.where(f"NOT ({is_valid})").selectExpr(
        "*", f"'lacks ' || {invalid_columns} AS reason"
    )
