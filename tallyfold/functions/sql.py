"""Helpers for safely building SQL expression strings.

Projections here often have one expression per column or category. Building them as strings takes one JVM call,
whereas the Column API takes several for every node of every expression.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Sequence

# Characters that would end a string literal, start an escape or trigger variable substitution.
_SPECIAL_CHAR_PATTERN = re.compile(r"['\\$\x00-\x1f]")
# Long lists of constants are split into hash buckets, so a lookup scans about this many values.
_VALUES_PER_BUCKET = 32


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | None) -> str:
    """Convert a Python scalar to a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _SPECIAL_CHAR_PATTERN.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL constant for {type(value).__name__} values")


def array_of(expressions: Iterable[str], element_type: str = "string") -> str:
    """Build a SQL array from the expressions; ``element_type`` sets the type of an empty array."""
    elements = ", ".join(expressions)
    return (
        f"array({elements})" if elements else f"cast(array() AS array<{element_type}>)"
    )


def index_of(values: Sequence, expression: str) -> str:
    """Return SQL for the zero-based index of ``expression`` in constant ``values``; null if it is null or not found."""
    if not values:
        return "int(NULL)"
    if len(values) > 2 * _VALUES_PER_BUCKET and all(
        type(value) in (str, int) for value in values
    ):
        return _bucketed_index_of(values, expression)
    position = f"int(array_position({array_of(map(literal, values))}, {expression}))"
    # The lookup turns -1 into null; nullif would search the values twice.
    return f"get(sequence(0, {len(values)}), {position} - 1)"


def _bucketed_index_of(values: Sequence, expression: str) -> str:
    buckets = [[] for _ in range(len(values) // _VALUES_PER_BUCKET)]
    for index, value in enumerate(values):
        buckets[zlib.crc32(str(value).encode()) % len(buckets)].append(index)
    bucket_values = array_of(
        array_of(literal(str(values[index])) for index in bucket) for bucket in buckets
    )
    bucket_indices = array_of(array_of(map(str, bucket), "int") for bucket in buckets)
    bucket_id = f"int(crc32(string({expression})) % {len(buckets)})"
    return f"get({bucket_indices}[{bucket_id}], int(array_position({bucket_values}[{bucket_id}], string({expression}))) - 1)"


def value_at(values: Sequence, index: str) -> str:
    """Return SQL for the constant at a zero-based ``index``; null if the index is null or out of range."""
    return f"get({array_of(map(literal, values))}, {index})"


def evaluate_once(expression: str, name: str) -> str:
    """Build a select item that evaluates an expensive expression only once.

    The optimiser would inline a plain column into every filter that references it.
    """
    return f"explode(array({expression})) AS {name}"


def concat_names_where(conditions: dict[str, str], separator: str = ",") -> str:
    """Return SQL that concatenates the names whose condition is true."""
    name_exprs = (
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws({', '.join([literal(separator), *name_exprs])})"


def count_where(conditions: Iterable[str]) -> str:
    """Return SQL that counts how many of the conditions are true."""
    return (
        "("
        + (" + ".join(f"if({condition}, 1, 0)" for condition in conditions) or "0")
        + ")"
    )
