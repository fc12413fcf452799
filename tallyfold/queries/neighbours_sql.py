"""DuckDB reference SQL for the nearest-neighbour queries, using brute-force search."""

from tallyfold.queries.forms_sql import FORM_VALUES, MESSAGE_VALUES, TYPED_FIELDS
from tallyfold.queries.inputs_sql import (
    EXAMPLES,
    FOLDS,
    MACRO_SCORES,
    NUMERICS,
    SCALE,
    SCALING,
    class_scores,
    render_each,
    encoded_cells,
    held_out,
)
from tallyfold.queries.intake_sql import PREPARE_TABLE


def _scaled_vectors_sql(feature_values: str) -> str:
    return f"""(
        SELECT 0 AS fit, id, list((value - mean) / scale ORDER BY feature_no) AS vector
        FROM {feature_values} JOIN scaling USING (feature_no) GROUP BY id)"""


def _nearest_neighbours_sql(query_vectors: str, train_vectors: str) -> str:
    """Build a subquery of the 11 nearest training vectors for each query vector, joined on ``fit``."""
    return f"""(
        SELECT fit, asked.id, known.id AS neighbour_id, known.class,
               list_distance(asked.vector, known.vector) AS distance,
               (row_number() OVER (PARTITION BY fit, asked.id ORDER BY round(distance ** 2, 9), known.id))::INTEGER
                   AS neighbour_no
        FROM {query_vectors} AS asked JOIN {train_vectors} AS known USING (fit) QUALIFY neighbour_no <= 11)"""


def _votes_sql(neighbours: str) -> str:
    """Build a subquery of every candidate's prediction for each query vector."""
    return f"""(
        SELECT fit, id, candidate_no, k, weighting, class AS predicted, sum(weight ORDER BY neighbour_no) AS total,
               total / sum(total) OVER (PARTITION BY fit, id, candidate_no) AS vote_share
        FROM (SELECT *, CASE WHEN weighting = 'uniform' THEN 1
                             WHEN min(distance) OVER (PARTITION BY fit, id, candidate_no) = 0
                                 THEN (distance = 0)::INTEGER
                             ELSE 1 / distance END AS weight
              FROM {neighbours} JOIN candidates ON neighbour_no <= k)
        GROUP BY fit, id, candidate_no, k, weighting, class
        QUALIFY row_number() OVER (PARTITION BY fit, id, candidate_no ORDER BY total DESC, class) = 1)"""


def _predictions_sql(source: str, id_column: str, k: int, weighting: str) -> str:
    votes = _votes_sql(
        _nearest_neighbours_sql(
            _scaled_vectors_sql(encoded_cells(source, id_column)), "stored"
        )
    )
    return f"(SELECT id AS {id_column}, predicted FROM {votes} WHERE k = {k} AND weighting = '{weighting}')"


# Requires the ``labelled`` (id, class, is_test), ``cells`` and ``scaling`` CTEs.
_MODEL = f"""
candidates AS (
    SELECT number::INTEGER AS candidate_no, (3 + number // 2 * 2)::INTEGER AS k,
           if(number % 2 = 0, 'uniform', 'distance') AS weighting
    FROM range(10) AS ten(number)),
vectors AS MATERIALIZED (SELECT * FROM {_scaled_vectors_sql("cells")} JOIN labelled USING (id)),
stored AS (SELECT * FROM vectors WHERE NOT is_test),
test_nearest AS MATERIALIZED {_nearest_neighbours_sql("(SELECT * FROM vectors WHERE is_test)", "stored")},
test_votes AS MATERIALIZED (SELECT *, class AS actual FROM {_votes_sql("test_nearest")} JOIN labelled USING (id))"""

_LABELLED = (
    "labelled AS (SELECT record_id AS id, target_class AS class, is_test FROM used)"
)
_PATIENT_MODEL = f"{EXAMPLES}, {_LABELLED}, {_MODEL}"

_TUNING = f"""
fold_vectors AS MATERIALIZED (
    SELECT fold_scaling.fold AS fit, id, target_class AS class, fold_scaling.fold = folds.fold AS is_asked,
           list((value - mean) / scale ORDER BY feature_no) AS vector
    FROM cells JOIN fold_scaling USING (feature_no) JOIN folds USING (id) GROUP BY ALL),
fold_nearest AS MATERIALIZED
    {_nearest_neighbours_sql("(SELECT * FROM fold_vectors WHERE is_asked)", "(SELECT * FROM fold_vectors WHERE NOT is_asked)")},
fold_votes AS (SELECT *, class AS actual FROM {_votes_sql("fold_nearest")} JOIN labelled USING (id)),
fold_scores AS MATERIALIZED (
    SELECT candidate_no, fit AS fold, k, weighting, {MACRO_SCORES}
    FROM {class_scores("fold_votes", "candidate_no, fit, k, weighting")} GROUP BY ALL),
best AS (
    SELECT metric, candidate_no, k, weighting, avg(score) AS cv_score
    FROM (UNPIVOT fold_scores ON macro_precision, macro_recall, macro_f1 INTO NAME metric VALUE score)
    GROUP BY metric, candidate_no, k, weighting
    QUALIFY row_number() OVER (PARTITION BY metric ORDER BY round(cv_score, 12) DESC, candidate_no) = 1)"""
_SEARCH = f"{_PATIENT_MODEL}, {_TUNING}"

KNN_NEIGHBOURS = f"""
WITH {_PATIENT_MODEL}
SELECT id AS record_id, neighbour_no, neighbour_id, class AS neighbour_class, distance FROM test_nearest"""

KNN_UNIFORM = f"""
WITH {_PATIENT_MODEL}
SELECT id AS record_id, k, actual, predicted, total::INTEGER AS vote_count
FROM test_votes WHERE weighting = 'uniform'"""

KNN_DISTANCE = f"""
WITH {_PATIENT_MODEL}
SELECT id AS record_id, k, actual, predicted, vote_share FROM test_votes WHERE weighting = 'distance'"""

KNN_HOLDOUT_REPORT = f"""
WITH {_PATIENT_MODEL}
SELECT * EXCLUDE (k, weighting)
FROM {class_scores("test_votes", "k, weighting")} WHERE k = 5 AND weighting = 'uniform'"""

KNN_VECTORS = f"""
WITH labelled AS MATERIALIZED (
    SELECT vec_id AS id, label AS class, embedding, {held_out("vec_id")} AS is_test FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
cells AS (SELECT id, unnest(range(64)) AS feature_no, unnest(embedding)::DOUBLE AS value FROM labelled),
scaling AS (
    SELECT feature_no, avg(value) AS mean, {SCALE} AS scale
    FROM cells JOIN labelled USING (id) WHERE NOT is_test GROUP BY feature_no),
{_MODEL}
SELECT id AS vec_id, actual, predicted, neighbour_id AS nearest_id
FROM test_votes JOIN test_nearest USING (id) WHERE k = 5 AND weighting = 'uniform' AND neighbour_no = 1"""

KNN_GRID_SEARCH = f"WITH {_SEARCH} SELECT * FROM fold_scores"

BEST_MODEL_BY_METRIC = f"""
WITH {_SEARCH},
test_scores AS (SELECT candidate_no, {MACRO_SCORES} FROM {class_scores("test_votes", "candidate_no")} GROUP BY ALL)
SELECT replace(metric, 'macro_', '') AS metric, k, weighting, cv_score, test_score
FROM best
JOIN (UNPIVOT test_scores ON macro_precision, macro_recall, macro_f1 INTO NAME metric VALUE test_score)
    USING (metric, candidate_no)"""

TRAIN_KNN = f"""
WITH {_SEARCH}
SELECT id AS record_id, actual, predicted, k, weighting, cv_score
FROM test_votes JOIN best USING (k, weighting) WHERE metric = 'macro_precision'"""

TRAIN_PREPARED = f"""
WITH sparse AS MATERIALIZED ({PREPARE_TABLE}),
used AS MATERIALIZED (
    SELECT line_id AS record_id, target_class, {held_out("line_id")} AS is_test
    FROM sparse WHERE target_class IS NOT NULL GROUP BY line_id, target_class HAVING bool_and(isfinite(feature_value))),
cells AS MATERIALIZED (
    SELECT line_id AS id, feature_no, coalesce(feature_value, 0) AS value
    FROM (SELECT record_id AS line_id, feature_no FROM used, (SELECT DISTINCT feature_no FROM sparse))
    LEFT JOIN sparse USING (line_id, feature_no)),
{FOLDS}, {SCALING}, {_LABELLED}, {_MODEL}, {_TUNING}
SELECT id AS line_id, actual, predicted, k, weighting, cv_score
FROM test_votes JOIN best USING (k, weighting) WHERE metric = 'macro_precision'"""

_SCORABLE = f"scorable AS MATERIALIZED (SELECT * FROM referrals WHERE {render_each('isfinite({name})', NUMERICS, ' AND ')})"

BATCH_PREDICT = f"""
WITH {_PATIENT_MODEL}, {_SCORABLE}
SELECT referral_id, predicted
FROM referrals LEFT JOIN {_predictions_sql("scorable", "referral_id", 11, "distance")} USING (referral_id)"""

REFERRAL_VOTES = f"""
WITH {_PATIENT_MODEL}, {_SCORABLE}
SELECT referral_id, predicted AS knn_vote
FROM referrals LEFT JOIN {_predictions_sql("scorable", "referral_id", 5, "uniform")} USING (referral_id)"""

SCORE_NEW_SUBMISSIONS = f"""
WITH {_PATIENT_MODEL}, {FORM_VALUES},
accepted AS MATERIALIZED (
    SELECT submission_id, {TYPED_FIELDS} FROM form_values GROUP BY submission_id HAVING count(fault) = 0)
SELECT submission_id, strftime(submitted_at, '%Y-%m') AS scored_in, predicted
FROM forms LEFT JOIN {_predictions_sql("accepted", "submission_id", 5, "uniform")} USING (submission_id)"""

MESSAGE_ANSWERS = f"""
WITH {_PATIENT_MODEL}, {MESSAGE_VALUES},
accepted AS MATERIALIZED (
    SELECT message_id, {TYPED_FIELDS} FROM message_values GROUP BY message_id HAVING count(fault) = 0)
SELECT * FROM {_predictions_sql("accepted", "message_id", 5, "uniform")}"""
