"""DuckDB reference SQL for the form and JSON request queries."""

from tallyfold.queries.inputs_sql import (
    FEATURE_LIST,
    FEATURES,
    NUMERICS,
    render_by_role,
    render_each,
    unpivot_sql,
    parse_number_sql,
)

_FORMS = "(SELECT DISTINCT * FROM submissions)"
_TEXT_COLUMNS = ("full_name", *FEATURES)

_VALIDATION_ERROR = """
CASE WHEN value IS NULL OR value = '' THEN 'missing'
     WHEN field_kind = 'choice' THEN if(list_contains(choices, value), NULL, 'not_allowed')
     WHEN parsed IS NULL OR isinf(parsed) THEN 'not_number'
     WHEN parsed <> floor(parsed) THEN 'not_whole'
     WHEN parsed NOT BETWEEN coalesce(min_value, -2147483648) AND coalesce(max_value, 2147483647) THEN 'out_of_range'
END"""
_IS_EMPTY = (
    "(value IS NULL OR value = '' OR (field_kind = 'integer' AND value = 'NaN'))"
)
_STATUS = "CASE WHEN count(fault) = 0 THEN 'accepted' WHEN bool_or(is_empty) THEN 'incomplete' ELSE 'invalid' END"
_BAD_FIELDS = "coalesce(string_agg(field_name, ',' ORDER BY field_no) FILTER (fault IS NOT NULL), '')"

# Pivot from one row per field to one typed row per request.
TYPED_FIELDS = render_by_role(
    "max(try_cast(parsed AS INTEGER)) FILTER (field_name = '{name}' AND parsed = floor(parsed))",
    "max(value) FILTER (field_name = '{name}' AND is_text)",
)

FORM_VALUES = f"""
forms AS MATERIALIZED {_FORMS},
form_values AS MATERIALIZED (
    SELECT *, true AS is_text, {parse_number_sql("value")} AS parsed, {_VALIDATION_ERROR} AS fault, {_IS_EMPTY} AS is_empty
    FROM {unpivot_sql("forms", FEATURES, "submission_id")} JOIN form_fields ON column_name = field_name)"""

MESSAGE_VALUES = f"""
messages AS MATERIALIZED (
    SELECT DISTINCT message_id,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS request
    FROM request_messages),
members AS MATERIALIZED (
    SELECT message_id, member.key AS heading, member.value ->> '$' AS value, member.type = 'VARCHAR' AS is_text
    FROM messages, json_each(request) AS member
    QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1),
message_values AS MATERIALIZED (
    SELECT *, {parse_number_sql("value")} AS parsed, {_VALIDATION_ERROR} AS fault, {_IS_EMPTY} AS is_empty
    FROM (SELECT * FROM messages, form_fields) LEFT JOIN members USING (message_id, heading))"""

RECORDS_TO_TABLE = f"""
WITH {MESSAGE_VALUES}
SELECT message_id, count(request) > 0 AS readable, any_value(full_name) AS full_name, {TYPED_FIELDS}
FROM message_values
LEFT JOIN (SELECT message_id, value AS full_name FROM members WHERE heading = 'Full name' AND is_text)
    USING (message_id)
GROUP BY message_id"""

MESSAGE_STATUS = f"""
WITH {MESSAGE_VALUES}
SELECT message_id, if(count(request) = 0, 'unreadable', {_STATUS}) AS status,
       if(count(request) = 0, NULL, {_BAD_FIELDS}) AS bad_fields
FROM message_values GROUP BY message_id"""

LAST_ROW_PER_NAME = f"""
SELECT full_name, submission_id, count(*) OVER (PARTITION BY full_name) AS form_count, {FEATURE_LIST}
FROM (SELECT * REPLACE (coalesce(full_name, '') AS full_name) FROM {_FORMS})
QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY submitted_at DESC, submission_id DESC) = 1"""

FILL_DEFAULTS = f"""
WITH {FORM_VALUES}
SELECT submission_id,
       {render_each("max(coalesce(value, default_value)) FILTER (field_name = '{name}') AS {name}", FEATURES)},
       (count(default_value) FILTER (value IS NULL))::INTEGER AS filled_count,
       (count(*) - count(coalesce(value, default_value)))::INTEGER AS still_null
FROM form_values GROUP BY submission_id"""

CHECK_COMPLETE = f"""
WITH {FORM_VALUES}
SELECT submission_id, NOT bool_or(is_empty) AS complete,
       NOT bool_or(is_empty OR (field_kind = 'integer' AND parsed IS NOT DISTINCT FROM 0)) AS complete_nonzero,
       coalesce(string_agg(field_name, ',' ORDER BY field_no) FILTER (is_empty), '') AS missing_fields
FROM form_values GROUP BY submission_id"""

CHECK_DOMAINS = f"""
WITH {FORM_VALUES}
SELECT submission_id, field_name, value AS bad_value, fault AS reason FROM form_values WHERE fault <> 'missing'"""

VALIDATE_SUBMISSIONS = f"""
WITH {FORM_VALUES}
SELECT submission_id, {_STATUS} AS status, count(fault)::INTEGER AS bad_count, {_BAD_FIELDS} AS bad_fields
FROM form_values GROUP BY submission_id"""

ASSERT_NUMERIC = f"""
WITH {FORM_VALUES}
SELECT field_name AS column_name, count(submission_id) = 0 AS passed, count(submission_id) AS bad_count,
       min(submission_id) AS first_bad_id, arg_min(value, submission_id) AS first_bad_value
FROM form_fields
LEFT JOIN (SELECT field_name, submission_id, value FROM form_values WHERE value <> 'NaN' AND parsed IS NULL)
    USING (field_name)
WHERE field_kind = 'integer' GROUP BY field_name"""

TO_NUMERIC = f"""
WITH forms AS {_FORMS}
SELECT submission_id, column_name, {parse_number_sql("value")} AS parsed FROM {unpivot_sql("forms", NUMERICS, "submission_id")}"""

NUMERIC_RATIO = f"""
SELECT column_name, count(*) AS row_count, count({parse_number_sql("value")}) AS number_count,
       number_count / row_count AS number_ratio
FROM {unpivot_sql("submissions", _TEXT_COLUMNS, "submission_id")} GROUP BY column_name"""

EXACT_CATEGORY_COUNTS = f"""
SELECT column_name, count(DISTINCT value) AS category_count, count(value) < count(*) AS has_null
FROM {unpivot_sql("submissions", _TEXT_COLUMNS, "submission_id")} GROUP BY column_name"""
