"""Label encoding, first-occurrence class ordering and balanced class weights."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from tallyfold.functions.sql import index_of, quoted, value_at
from tallyfold.operators.bounded import broadcast_if_small, collect_at_most

MAX_CLASSES = 100_000


@dataclass(frozen=True)
class Classes:
    """Map class labels to indices in the natural sort order of their type (code point order for strings)."""

    names: list

    @classmethod
    def fit(cls, rows: DataFrame, target: str) -> Classes:
        labels_df = (
            rows.select(quoted(target))
            .where(f"{quoted(target)} IS NOT NULL")
            .distinct()
        )
        return cls(
            sorted(
                label for (label,) in collect_at_most(labels_df, MAX_CLASSES, "classes")
            )
        )

    def __len__(self) -> int:
        return len(self.names)

    def code(self, label_expr: str) -> Column:
        """Encode the SQL expression ``label_expr`` as a class index. Null and unknown labels map to null."""
        return expr(index_of(self.names, label_expr))

    def name(self, index_expr: str) -> Column:
        """Decode the SQL expression ``index_expr`` to a class label. Null and unknown indices map to null."""
        return expr(value_at(self.names, index_expr))


def get_first_occurrences(rows: DataFrame, target: str, *order_by: str) -> dict:
    """Map each class to the ``order_by`` values of its first row, earliest first. This order breaks voting ties."""
    by_class = rows.where(f"{quoted(target)} IS NOT NULL").groupBy(quoted(target))
    by_class = by_class.agg(
        F.min(struct(*map(quoted, order_by)))
        if len(order_by) > 1
        else F.min(quoted(order_by[0]))
    )
    return dict(
        sorted(
            collect_at_most(by_class, MAX_CLASSES, "classes"), key=lambda row: row[1]
        )
    )


def with_balanced_weights(rows: DataFrame, target: str) -> DataFrame:
    """Return labelled rows with ``class_size`` and a ``row_weight`` that gives every class the same total weight."""
    labelled_df = rows.where(f"{quoted(target)} IS NOT NULL")
    class_sizes_df = broadcast_if_small(
        labelled_df.groupBy(quoted(target)).agg(count("*").alias("class_size"))
    )
    row_count, class_count = class_sizes_df.agg(F.sum("class_size"), count("*")).first()
    weight = lit(row_count) / (col("class_size") * class_count)
    return labelled_df.join(class_sizes_df, target).withColumn("row_weight", weight)
