"""DuckDB reference SQL for the raw CSV ingestion queries."""

from tallyfold.patients import INTAKE_COLUMNS
from tallyfold.queries.inputs_sql import (
    FEATURES,
    NUMERICS,
    render_by_role,
    render_each,
    unpivot_sql,
    parse_number_sql,
)

_FIELD = '"(?:[^"]|"")*"|[^",]*'

_RECORDS = f"""
lines AS (
    SELECT *, regexp_full_match(line_text, '({_FIELD})(,({_FIELD})){{33}}') AS well_formed
    FROM intake_lines WHERE line_no > 1 AND line_text <> ''),
records AS MATERIALIZED (
    SELECT line_id, file_name, line_no, {render_each("fields[{no} + 1] AS {name}", INTAKE_COLUMNS)}
    FROM (SELECT *, [CASE WHEN text NOT IN ('', 'NA', 'N/A', 'null', 'None', 'NaN') THEN text END FOR text IN
                        [CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END FOR raw IN
                            regexp_extract_all(line_text || ',', '({_FIELD}),', 1)]] AS fields
          FROM lines WHERE well_formed))"""

_ROLES = f"""{_RECORDS},
cells AS MATERIALIZED (SELECT *, {parse_number_sql("value")} AS parsed FROM {unpivot_sql("records", FEATURES, "line_id")}),
roles AS (
    SELECT column_name, count(parsed) / count(*) AS number_ratio, count(parsed) = count(*) AS is_numeric,
           count(DISTINCT value) + (count(value) < count(*))::INTEGER AS value_count
    FROM cells GROUP BY column_name)"""

CSV_SCAN = f"""
WITH {_RECORDS}
SELECT line_id, lines.file_name, well_formed, target_class, {render_by_role(parse_number_sql("{name}"), "{name}")}
FROM lines LEFT JOIN records USING (line_id)"""

CSV_INFER_TYPES = f"""
WITH {_RECORDS}
SELECT column_no, column_name,
       CASE WHEN count(try_cast(trim(value) AS BIGINT)) FILTER (regexp_full_match(value, ' *[+-]?[0-9]+ *')) = count(*)
                THEN 'bigint'
            WHEN count({parse_number_sql("value")}) = count(value) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) AS record_count, count(*) - count(value) AS missing_count
FROM {unpivot_sql("records", INTAKE_COLUMNS, "line_id")} GROUP BY column_no, column_name"""

CSV_ROW_NUMBERS = f"""
WITH {_RECORDS}
SELECT line_id, file_name, line_no, row_number() OVER (ORDER BY file_name, line_no, line_id) - 1 AS row_no
FROM records"""

COLUMN_ROLES = f"""
WITH {_ROLES}
SELECT column_name, number_ratio, if(is_numeric, 'numeric', 'categorical') AS column_role,
       if(is_numeric, 1, value_count) AS prepared_width
FROM roles"""

NUMERIC_BLOCKERS = f"""
WITH {_RECORDS}
SELECT file_name, column_name, count(*) AS record_count, count(*) - count(value) AS missing_count,
       count(value) - count({parse_number_sql("value")}) AS word_count,
       min(line_no) FILTER ({parse_number_sql("value")} IS NULL) AS first_line_no
FROM {unpivot_sql("records", NUMERICS, "file_name, line_no")}
GROUP BY file_name, column_name HAVING first_line_no IS NOT NULL"""

PREPARE_TABLE = f"""
WITH {_ROLES}
SELECT line_id,
       (dense_rank() OVER (ORDER BY NOT is_numeric, column_no, if(is_numeric, '', value) NULLS LAST) - 1)::INTEGER
           AS feature_no,
       if(is_numeric, column_name, column_name || '_' || coalesce(value, 'nan')) AS feature_name,
       if(is_numeric, parsed, 1) AS feature_value, target_class
FROM cells JOIN roles USING (column_name) JOIN records USING (line_id)"""

LINES_PER_OUTPUT = f"""
WITH {_RECORDS}
SELECT intake_lines.file_name, count(*) FILTER (well_formed) AS stored_count,
       count(*) FILTER (NOT well_formed) AS rejected_count, count(*) FILTER (well_formed IS NULL) AS skipped_count,
       count(*) FILTER (well_formed AND target_class IS NULL) AS unlabelled_count
FROM intake_lines LEFT JOIN lines USING (line_id) LEFT JOIN records USING (line_id) GROUP BY ALL"""
