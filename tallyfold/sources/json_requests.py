"""Parse and validate prediction requests sent as JSON objects keyed by form headings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    inline,
    lit,
    regexp_replace,
)

from tallyfold.functions.sql import evaluate_once, quoted
from tallyfold.operators import validation
from tallyfold.operators.validation import Field, Form

MESSAGES_SCHEMA = "message_id bigint, sent_at timestamp_ntz, payload string"
NAME_FIELD = Field("full_name", "Full name", is_integer=False)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'
_MARK = "~"


def _parse_text_fields(
    messages_df: DataFrame, form: Form, show_mistyped: bool
) -> DataFrame:
    """Add ``readable``, ``full_name`` and one string column per field, parsing ``payload`` once.

    A non-string value in a text field becomes null, or its JSON in angle brackets if ``show_mistyped`` is set.
    """
    fields = (NAME_FIELD, *form.fields)
    json_keys = {field.name: quoted(_MARK + field.heading) for field in fields}
    # Spark coerces any JSON value into a string column, so prefix JSON strings to distinguish "true" from true.
    prefixed = regexp_replace("payload", _JSON_STRING, f'"{_MARK}$1')
    # Spark also ignores text after the first value. Once wrapped, such text breaks the array or shifts the sentinel.
    wrapped = concat(lit('{"parts":['), prefixed, lit(',{"seal":true}]}'))
    fields_ddl = ", ".join(f"{key}: string" for key in json_keys.values())
    document = from_json(
        wrapped,
        f"parts array<struct<{fields_ddl}, seal: boolean>>, damage string",
        _STRICT_JSON,
    )
    request_sql = "if(damage IS NULL AND get(parts, 1).seal, get(parts, 0), NULL)"
    df = messages_df.select("*", inline(array(document))).selectExpr(
        "*", evaluate_once(request_sql, "request")
    )

    def to_sql(field: Field) -> str:
        value = f"request.{json_keys[field.name]}"
        mistyped = f"'<' || {value} || '>'" if show_mistyped else "NULL"
        fallback = value if field.is_integer else mistyped
        return f"if(startswith({value}, '{_MARK}'), substr({value}, 2), {fallback}) AS {quoted(field.name)}"

    return df.selectExpr(
        *map(quoted, messages_df.columns),
        "request IS NOT NULL AS readable",
        *map(to_sql, fields),
    )


def parse_requests(messages_df: DataFrame, form: Form) -> DataFrame:
    """Add ``readable`` and the request fields, cast to the training schema. Allowed values and ranges are not checked.

    Only top-level keys are read, and a duplicate key takes its last value. Values of the wrong type become null.
    """
    return validation.with_types(
        _parse_text_fields(messages_df, form, show_mistyped=False), form
    )


def validate_requests(messages_df: DataFrame, form: Form) -> DataFrame:
    """Validate requests as forms. A payload that is not a single JSON object is "unreadable", with null ``faults``."""
    validated_df = validation.assess(
        _parse_text_fields(messages_df, form, show_mistyped=True), form
    )
    updates = {
        "status": expr("if(readable, status, 'unreadable')"),
        "faults": expr("if(readable, faults, NULL)"),
    }
    return validated_df.withColumns(updates).drop("readable")
