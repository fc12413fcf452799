"""DuckDB reference SQL for the queries that preview, export and combine tables."""

from tallyfold.queries.inputs_sql import (
    CATEGORICALS,
    FEATURE_LIST,
    NUMERICS,
    render_by_role,
)

_DOUBLE = "CASE WHEN NOT isnan({name}::DOUBLE) THEN {name}::DOUBLE END"
_WIDENED_FEATURES = render_by_role(_DOUBLE, "{name}")
_IS_LATEST = "row_number() OVER (PARTITION BY referral_id ORDER BY labelled_at DESC, class_code DESC NULLS LAST) = 1"

CLASS_CODES = """(
    SELECT target_class, (row_number() OVER (ORDER BY target_class) - 1)::INTEGER AS class_code
    FROM (SELECT DISTINCT target_class FROM patient_records WHERE target_class IS NOT NULL))"""

HEAD_ROWS = f"SELECT record_id, target_class, {FEATURE_LIST} FROM patient_records ORDER BY record_id LIMIT 10"

LAST_ROW = f"SELECT record_id, target_class, {FEATURE_LIST} FROM patient_records ORDER BY record_id DESC LIMIT 1"

SELECT_FEATURES = (
    f"SELECT record_id, {', '.join(NUMERICS + CATEGORICALS)} FROM patient_records"
)

CSV_SINK = f"""
SELECT referral_id, nullif(referral_note, '') AS referral_note, {render_by_role(_DOUBLE, "nullif({name}, '')")}
FROM referrals"""

APPEND_ROWS = f"""
SELECT row_number() OVER (ORDER BY record_id NULLS LAST, referral_id) - 1 AS row_no,
       record_id, referral_id, target_class, referral_note, {_WIDENED_FEATURES}
FROM (SELECT * FROM patient_records UNION ALL BY NAME SELECT * FROM referrals)"""

ATTACH_COLUMNS = f"""
SELECT referral_id, referrals.referral_id IS NOT NULL AS has_features, labelled_at IS NOT NULL AS has_label,
       {_WIDENED_FEATURES}, class_code
FROM referrals FULL JOIN (SELECT * FROM referral_labels QUALIFY {_IS_LATEST}) USING (referral_id)"""

MERGE_REFERRALS = f"""
SELECT 'patient_records' AS origin, record_id AS source_id, target_class, {_WIDENED_FEATURES} FROM patient_records
UNION ALL
SELECT 'referrals', referral_id, target_class, {_WIDENED_FEATURES}
FROM referrals JOIN referral_labels USING (referral_id) JOIN {CLASS_CODES} USING (class_code) QUALIFY {_IS_LATEST}"""
