"""DuckDB SQL for the vote log queries."""

from tallyfold.queries.inputs_sql import MACRO_SCORES, class_scores

_VOTES = f"""
counted AS MATERIALIZED (
    SELECT * FROM model_votes
    JOIN (VALUES ('knn', 50), ('logistic', 75), ('forest', 90), ('svm', 75), ('boosting', 90))
        AS weights(model_name, weight) USING (model_name)
    WHERE voted_class IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id, model_name ORDER BY voted_at DESC, vote_id DESC) = 1),
tallies AS (
    SELECT case_id, voted_class, sum(weight)::INTEGER AS weight_total, count(*)::INTEGER AS model_count
    FROM counted GROUP BY case_id, voted_class),
winners AS MATERIALIZED (
    SELECT case_id, voted_class AS winner, weight_total,
           (sum(model_count) OVER (PARTITION BY case_id))::INTEGER AS model_count,
           count(*) OVER (PARTITION BY case_id, weight_total) > 1 AS tied
    FROM tallies
    LEFT JOIN (SELECT target_class, min(record_id) AS first_id FROM patient_records GROUP BY target_class)
        ON voted_class = target_class
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY weight_total DESC, first_id NULLS LAST, voted_class) = 1),
confirmed AS (SELECT case_id, confirmed_class AS actual FROM case_outcomes WHERE confirmed_class IS NOT NULL),
pairs AS MATERIALIZED (
    SELECT case_id, model_name, actual, voted_class AS predicted FROM counted JOIN confirmed USING (case_id)),
scores AS MATERIALIZED {class_scores("pairs", "model_name")}"""

VOTE_TALLY = f"WITH {_VOTES} SELECT * FROM tallies"

VOTE_WINNER = f"WITH {_VOTES} SELECT * FROM winners"

CONFUSION_MATRIX = f"""
WITH {_VOTES}
SELECT model_name, actual, predicted, count(case_id) AS case_count
FROM (SELECT model_name, class_name AS actual FROM scores)
JOIN (SELECT model_name, class_name AS predicted FROM scores) USING (model_name)
LEFT JOIN pairs USING (model_name, actual, predicted)
GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH {_VOTES}
SELECT model_name, 'class' AS row_kind, class_name, precision_score, recall_score, f1_score, support FROM scores
UNION ALL
SELECT model_name, 'macro', '', {MACRO_SCORES}, sum(support)::BIGINT FROM scores GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', '', sum(precision_score * support) / sum(support),
       sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), sum(support)::BIGINT
FROM scores GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', '', avg((actual = predicted)::INTEGER) AS hits, hits, hits, count(*)
FROM pairs GROUP BY model_name"""

MACRO_SCORE = f"""
WITH {_VOTES} SELECT model_name, count(*)::INTEGER AS class_count, {MACRO_SCORES} FROM scores GROUP BY model_name"""

ENSEMBLE_VERSUS_MEMBERS = f"""
WITH {_VOTES},
answers AS MATERIALIZED (
    SELECT model_name AS scorer, actual, predicted, winner FROM pairs JOIN winners USING (case_id) WHERE model_count = 5
    UNION ALL
    SELECT 'ensemble', actual, winner, winner FROM confirmed JOIN winners USING (case_id) WHERE model_count = 5)
SELECT *
FROM (SELECT scorer, count(*) AS case_count, avg((predicted = actual)::INTEGER) AS accuracy,
             avg((predicted = winner)::INTEGER) AS winner_agreement
      FROM answers GROUP BY scorer)
JOIN (SELECT scorer, avg(precision_score) AS macro_precision FROM {class_scores("answers", "scorer")} GROUP BY scorer)
    USING (scorer)"""

FULL_BALLOT_WINNERS = f"""
WITH {_VOTES}
SELECT case_id, winner, weight_total, max(vote_id) AS last_vote_id
FROM winners JOIN counted USING (case_id) WHERE model_count = 5 GROUP BY ALL"""

WINNER_CONFUSION = f"""
WITH {_VOTES}
SELECT actual, winner AS predicted, count(*) AS case_count FROM winners JOIN confirmed USING (case_id) GROUP BY ALL"""
