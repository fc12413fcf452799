"""DuckDB reference SQL for the queries that encode, scale and split the labelled table."""

from collections.abc import Iterable

from tallyfold.queries.inputs_sql import (
    CATEGORICALS,
    EXAMPLES,
    FOLD,
    SCALE,
    encoded_cells,
    held_out,
    unpivot_sql,
)
from tallyfold.queries.tables_sql import CLASS_CODES


def _one_hot_sql(source: str, id_column: str, columns: Iterable[str]) -> str:
    return f"""(
        WITH seen AS MATERIALIZED {unpivot_sql(source, columns, id_column)}
        SELECT {id_column},
               string_agg(if(value IS NOT DISTINCT FROM category, '1', '0'), '' ORDER BY column_no, category NULLS LAST)
                   AS indicators
        FROM seen JOIN (SELECT DISTINCT column_no, value AS category FROM seen) USING (column_no)
        GROUP BY {id_column})"""


FEATURE_NAMES = f"WITH {EXAMPLES} SELECT * FROM features"

ONE_HOT = f"SELECT * FROM {_one_hot_sql('patient_records', 'record_id', CATEGORICALS)}"

ALIGN_FEATURES = f"""
WITH {EXAMPLES}
SELECT id AS referral_id, feature_no, CASE WHEN isfinite(value) THEN value END AS feature_value
FROM {encoded_cells("referrals", "referral_id")}"""

UNSEEN_CATEGORIES = f"""
WITH {EXAMPLES}
SELECT column_name, value AS category, count(*) AS row_count, count(*) / (SELECT count(*) FROM referrals) AS row_share,
       min(referral_id) AS first_referral_id
FROM {unpivot_sql("referrals", CATEGORICALS, "referral_id")} AS arrived
ANTI JOIN features ON arrived.column_name = features.column_name AND value IS NOT DISTINCT FROM features.category
GROUP BY column_name, value"""

LABEL_ENCODE = f"""
SELECT record_id, target_class, class_code FROM patient_records LEFT JOIN {CLASS_CODES} USING (target_class)"""

LABEL_DECODE = f"""
SELECT referral_id, class_code, target_class AS class_name
FROM referral_labels LEFT JOIN {CLASS_CODES} USING (class_code)"""

DISTINCT_LABELS = """
SELECT target_class, min(record_id) AS first_record_id,
       (row_number() OVER (ORDER BY min(record_id)) - 1)::INTEGER AS seen_no
FROM patient_records WHERE target_class IS NOT NULL GROUP BY target_class"""

CLASS_WEIGHTS = """
SELECT record_id, target_class, count(*) OVER (PARTITION BY target_class) AS class_size,
       count(*) OVER () / (count(DISTINCT target_class) OVER () * class_size) AS row_weight
FROM patient_records WHERE target_class IS NOT NULL"""

STANDARD_SCALE = f"""
WITH {EXAMPLES}
SELECT record_id, feature_no, is_test, (value - mean) / scale AS scaled_value
FROM cells JOIN scaling USING (feature_no) JOIN used ON id = record_id"""

FOLD_SCALERS = f"""
WITH {EXAMPLES}
SELECT fold, feature_no, fit_rows, mean AS feature_mean, scale AS feature_scale FROM fold_scaling"""

HOLDOUT_SPLIT = (
    f"SELECT record_id, {held_out('record_id')} AS is_test FROM patient_records"
)

STRATIFIED_FOLDS = f"SELECT record_id, target_class, {FOLD} AS fold FROM patient_records WHERE target_class IS NOT NULL"

PREPARE_ANY_TABLE = f"""
WITH kept AS MATERIALIZED (
    SELECT * FROM orders JOIN customer ON o_custkey = c_custkey WHERE NOT isnan(o_totalprice) AND NOT isnan(c_acctbal))
SELECT o_orderkey, o_totalprice, c_acctbal, indicators, o_orderstatus
FROM kept JOIN {_one_hot_sql("kept", "o_orderkey", ["o_orderpriority", "c_mktsegment"])} USING (o_orderkey)"""

CATEGORY_DICTIONARY = f"""
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY value NULLS LAST) - 1)::INTEGER AS category_no,
       value AS category, count(*) AS row_count, min(record_id) AS first_record_id
FROM {unpivot_sql("patient_records", ["target_class", *CATEGORICALS], "record_id")}
WHERE column_name <> 'target_class' OR value IS NOT NULL GROUP BY column_name, value"""

SCALER_STATISTICS = f"""
WITH {EXAMPLES}
SELECT feature_no, count(*) AS row_count, avg(value) AS feature_mean, {SCALE} AS feature_scale
FROM cells GROUP BY feature_no"""
