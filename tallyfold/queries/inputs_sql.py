"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference SQL is only used to verify query results. It favours clarity over performance and never runs on Spark.
"""

from collections.abc import Iterable

from tallyfold.patients import PATIENTS

FEATURES = PATIENTS.features
NUMERICS = PATIENTS.numerics
CATEGORICALS = PATIENTS.categoricals
FEATURE_LIST = ", ".join(FEATURES)


def render_each(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Render the template with each column's ``{name}`` and zero-based index ``{no}``, and join the results."""
    return separator.join(
        template.format(name=name, no=index) for index, name in enumerate(columns)
    )


def render_by_role(numeric_template: str, categorical_template: str) -> str:
    """Build a select list of all features, using separate templates for numeric and categorical columns."""
    templates = {
        name: numeric_template if name in NUMERICS else categorical_template
        for name in FEATURES
    }
    return ", ".join(
        f"{template.format(name=name)} AS {name}"
        for name, template in templates.items()
    )


def unpivot_sql(source: str, columns: Iterable[str], id_columns: str) -> str:
    """Build a subquery that unpivots ``columns`` into rows of ``column_no``, ``column_name`` and ``value``."""
    template = f"SELECT {id_columns}, {{no}} AS column_no, '{{name}}' AS column_name, {{name}} AS value FROM {source}"
    return "(" + render_each(template, columns, " UNION ALL ") + ")"


def parse_number_sql(expr: str) -> str:
    pattern = (
        r" *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity)) *"
    )
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(trim({expr}) AS DOUBLE) END)"


def held_out(id_column: str) -> str:
    return f"row_number() OVER (ORDER BY md5('42:split:' || {id_column}), {id_column}) <= (count(*) OVER () + 4) // 5"


def encoded_cells(source: str, id_column: str) -> str:
    """Build a subquery with ``id``, ``feature_no`` and the unscaled ``value`` for each source row and feature."""
    return f"""(
        SELECT id, feature_no, value::DOUBLE AS value
        FROM {unpivot_sql(source, NUMERICS, f"{id_column} AS id")} JOIN features USING (column_name)
        UNION ALL
        SELECT id, feature_no, (value IS NOT DISTINCT FROM category)::DOUBLE
        FROM {unpivot_sql(source, CATEGORICALS, f"{id_column} AS id")} JOIN features USING (column_name))"""


FOLD = "((row_number() OVER (ORDER BY target_class, md5('42:fold:' || record_id), record_id) - 1) % 5)::INTEGER"
SCALE = "CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END"
FOLDS = f"folds AS MATERIALIZED (SELECT record_id AS id, target_class, {FOLD} AS fold FROM used WHERE NOT is_test)"
# Scaler statistics for the full training set, and for the training set with each fold held out.
SCALING = f"""
scaling AS (
    SELECT feature_no, avg(value) AS mean, {SCALE} AS scale FROM cells JOIN folds USING (id) GROUP BY feature_no),
fold_scaling AS (
    SELECT left_out::INTEGER AS fold, feature_no, count(*) AS fit_rows, avg(value) AS mean, {SCALE} AS scale
    FROM cells JOIN folds USING (id) JOIN range(5) AS five(left_out) ON folds.fold <> left_out
    GROUP BY left_out, feature_no)"""

# CTEs for the valid patient records and their encoded features.
EXAMPLES = f"""
used AS MATERIALIZED (
    SELECT *, {held_out("record_id")} AS is_test
    FROM patient_records WHERE target_class IS NOT NULL AND {render_each("{name} IS NOT NULL", NUMERICS, " AND ")}),
{FOLDS},
features AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY part, column_no, category NULLS LAST) - 1)::INTEGER AS feature_no,
           feature_name, column_name, category
    FROM (SELECT DISTINCT 1 AS part, column_no, column_name, value AS category,
                 column_name || '_' || coalesce(value, 'nan') AS feature_name
          FROM {unpivot_sql("used", CATEGORICALS, "record_id")}
          UNION ALL {render_each("SELECT 0, {no}, '{name}', NULL, '{name}'", NUMERICS, " UNION ALL ")})),
cells AS MATERIALIZED {encoded_cells("used", "record_id")},
{SCALING}"""


def class_scores(predictions: str, group_keys: str) -> str:
    """Build a subquery of per-class counts and scores from ``actual`` and ``predicted``, grouped by ``group_keys``."""
    return f"""(
        SELECT *, coalesce(hit_count / nullif(predicted_count, 0), 0) AS precision_score,
               coalesce(hit_count / nullif(support, 0), 0) AS recall_score,
               coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
        FROM (SELECT {group_keys}, class_name, count(*) FILTER (actual = class_name) AS support,
                     count(*) FILTER (predicted = class_name) AS predicted_count,
                     count(*) FILTER (actual = predicted) AS hit_count
              FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS class_name FROM {predictions})
              GROUP BY ALL))"""


MACRO_SCORES = "avg(precision_score) AS macro_precision, avg(recall_score) AS macro_recall, avg(f1_score) AS macro_f1"
