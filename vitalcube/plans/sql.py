"""Reference SQL stating what some jobs return, for checking them on small tables.

Each statement runs in DuckDB over the raw tables registered as views under their
names, and returns the same rows as the named job (order aside).
"""

from __future__ import annotations

# Balanced class weight n / (k * n_c) per target label, NaN read as missing.
CLASS_WEIGHTS_SQL = """
WITH y AS (
  SELECT CAST(Diabetes_binary AS BIGINT) AS label FROM survey_responses
  WHERE Diabetes_binary IS NOT NULL AND NOT isnan(Diabetes_binary)
), c AS (SELECT label, COUNT(*) AS n FROM y GROUP BY label)
SELECT label, n, (SELECT SUM(n) FROM c) / ((SELECT COUNT(*) FROM c) * n) AS weight FROM c
"""

# Count and share of each target label, the missing label (NULL or NaN) included.
CLASS_BALANCE_SQL = """
WITH y AS (
  SELECT CASE WHEN isnan(Diabetes_binary) THEN NULL ELSE Diabetes_binary END AS label FROM survey_responses
)
SELECT label, COUNT(*) AS n, COUNT(*) / (SELECT COUNT(*) FROM y) AS ratio FROM y GROUP BY label
"""

# The cube with no dimensions: the grand total, if it reaches support 1000.
ICEBERG_TOTAL_SQL = """
SELECT COUNT(*) AS support,
       COALESCE(SUM(CASE WHEN isnan(Diabetes_binary) THEN NULL ELSE Diabetes_binary END), 0.0) AS positive_count,
       SUM(CASE WHEN isnan(Diabetes_binary) THEN NULL ELSE Diabetes_binary END)
         / NULLIF(COUNT(CASE WHEN isnan(Diabetes_binary) THEN NULL ELSE Diabetes_binary END), 0) AS diabetes_rate
FROM survey_responses
HAVING COUNT(*) >= 1000
"""

# Iceberg cube over Age, Sex, Smoker, HighBP at support 1000: every grouping set,
# rolled-up dimensions shown as 'ALL', the NULL group as NULL.
ICEBERG_CUBE_SQL = """
WITH t AS (
  SELECT CAST(Age AS BIGINT) AS Age, CAST(Sex AS BIGINT) AS Sex, CAST(Smoker AS BIGINT) AS Smoker,
         CAST(HighBP AS BIGINT) AS HighBP,
         CASE WHEN isnan(Diabetes_binary) THEN NULL ELSE Diabetes_binary END AS y
  FROM survey_responses
)
SELECT CASE WHEN GROUPING(Age) = 1 THEN 'ALL' ELSE CAST(Age AS VARCHAR) END AS Age,
       CASE WHEN GROUPING(Sex) = 1 THEN 'ALL' ELSE CAST(Sex AS VARCHAR) END AS Sex,
       CASE WHEN GROUPING(Smoker) = 1 THEN 'ALL' ELSE CAST(Smoker AS VARCHAR) END AS Smoker,
       CASE WHEN GROUPING(HighBP) = 1 THEN 'ALL' ELSE CAST(HighBP AS VARCHAR) END AS HighBP,
       COUNT(*) AS support, COALESCE(SUM(y), 0.0) AS positive_count, SUM(y) / NULLIF(COUNT(y), 0) AS diabetes_rate
FROM t
GROUP BY CUBE (Age, Sex, Smoker, HighBP)
HAVING COUNT(*) >= 1000
"""

# Finest (Age, HighBP, HighChol, Smoker) groups with at least 2000 rows.
ICEBERG_GROUPS_SQL = """
WITH t AS (
  SELECT CAST(Age AS BIGINT) AS Age, CAST(HighBP AS BIGINT) AS HighBP, CAST(HighChol AS BIGINT) AS HighChol,
         CAST(Smoker AS BIGINT) AS Smoker,
         CASE WHEN isnan(Diabetes_binary) THEN NULL ELSE Diabetes_binary END AS y
  FROM survey_responses
)
SELECT Age, HighBP, HighChol, Smoker, COUNT(*) AS support, SUM(y) / NULLIF(COUNT(y), 0) AS diabetes_rate
FROM t GROUP BY Age, HighBP, HighChol, Smoker HAVING COUNT(*) >= 2000
"""

# Count and percent of each value of each code column, NULLs excluded.
VALUE_DISTRIBUTION_SQL = """
WITH v AS (
  UNPIVOT (
    SELECT Diabetes_binary, HighBP, HighChol, CholCheck, Smoker, Stroke, HeartDiseaseorAttack, PhysActivity,
           Fruits, Veggies, HvyAlcoholConsump, AnyHealthcare, NoDocbcCost, GenHlth, DiffWalk, Sex, Age,
           Education, Income
    FROM survey_responses
  ) ON COLUMNS(*) INTO NAME "column" VALUE value
), c AS (SELECT "column", value, COUNT(*) AS n FROM v WHERE NOT isnan(value) GROUP BY "column", value)
SELECT "column", value, n, round_even(100.0 * n / SUM(n) OVER (PARTITION BY "column"), 2) AS percent FROM c
"""

# Row counts per value and label for Age, Income and GenHlth.
CROSSTAB_BY_TARGET_SQL = """
WITH t AS (
  SELECT CASE WHEN isnan(Diabetes_binary) THEN NULL ELSE Diabetes_binary END AS label, Age, Income, GenHlth
  FROM survey_responses
)
SELECT 'Age' AS "column", Age AS value, label, COUNT(*) AS n FROM t
WHERE Age IS NOT NULL AND NOT isnan(Age) AND label IS NOT NULL GROUP BY Age, label
UNION ALL SELECT 'Income', Income, label, COUNT(*) FROM t
WHERE Income IS NOT NULL AND NOT isnan(Income) AND label IS NOT NULL GROUP BY Income, label
UNION ALL SELECT 'GenHlth', GenHlth, label, COUNT(*) FROM t
WHERE GenHlth IS NOT NULL AND NOT isnan(GenHlth) AND label IS NOT NULL GROUP BY GenHlth, label
"""


# Raw intake age to the 13 five-year bands.
AGE_BAND_SQL = """
SELECT submission_id, raw_age,
       CAST(CASE WHEN raw_age IS NULL THEN NULL WHEN raw_age < 25 THEN 1 WHEN raw_age >= 80 THEN 13
                 ELSE floor((raw_age - 15) / 5) END AS BIGINT) AS age_band
FROM intake_submissions
"""

# Body-mass index from intake weight and height.
DERIVE_BMI_SQL = """
SELECT submission_id, CASE WHEN height_cm <> 0 THEN weight_kg / ((height_cm / 100) * (height_cm / 100)) END AS bmi
FROM intake_submissions
"""

# Body risk score from BMI bands and raw age bands, at most 10.
BODY_SCORE_SQL = """
WITH b AS (
  SELECT submission_id, raw_age,
         CASE WHEN height_cm <> 0 THEN weight_kg / ((height_cm / 100) * (height_cm / 100)) END AS bmi
  FROM intake_submissions
)
SELECT submission_id,
       CAST(CASE WHEN bmi IS NULL OR raw_age IS NULL THEN NULL
                 ELSE least(10, (CASE WHEN bmi >= 30 THEN 7 WHEN bmi >= 25 THEN 4 ELSE 0 END)
                              + (CASE WHEN raw_age >= 60 THEN 3 WHEN raw_age >= 45 THEN 1 ELSE 0 END)) END AS BIGINT)
         AS body_score
FROM b
"""

# Cardiovascular score 4 HighBP + 4 HighChol + 2 HeartDiseaseorAttack, capped at 10.
CARDIO_SCORE_SQL = """
WITH r AS (SELECT submission_id, 4 * HighBP + 4 * HighChol + 2 * HeartDiseaseorAttack AS raw FROM intake_submissions)
SELECT submission_id, CAST(CASE WHEN raw > 10 THEN 10 ELSE raw END AS BIGINT) AS cardio_score FROM r
"""

# Lifestyle score 5 + 4 Smoker + 3 HvyAlcoholConsump - 3 PhysActivity - 2 Fruits - 2 Veggies, within 0..10.
LIFESTYLE_SCORE_SQL = """
WITH r AS (
  SELECT submission_id, 5 + 4 * Smoker + 3 * HvyAlcoholConsump - 3 * PhysActivity - 2 * Fruits - 2 * Veggies AS raw
  FROM intake_submissions
)
SELECT submission_id, CAST(CASE WHEN raw < 0 THEN 0 WHEN raw > 10 THEN 10 ELSE raw END AS BIGINT) AS lifestyle_score
FROM r
"""

# Form checks in order; a NULL value fails its check.
VALIDATE_INTAKE_SQL = """
WITH f AS (
  SELECT submission_id, list_filter([
    CASE WHEN raw_age BETWEEN 18 AND 120 THEN NULL ELSE 'raw_age' END,
    CASE WHEN height_cm BETWEEN 100 AND 250 THEN NULL ELSE 'height_cm' END,
    CASE WHEN weight_kg BETWEEN 30 AND 200 THEN NULL ELSE 'weight_kg' END,
    CASE WHEN Sex IN (0, 1) THEN NULL ELSE 'Sex' END,
    CASE WHEN Education BETWEEN 1 AND 6 THEN NULL ELSE 'Education' END,
    CASE WHEN Income BETWEEN 1 AND 8 THEN NULL ELSE 'Income' END,
    CASE WHEN GenHlth BETWEEN 1 AND 5 THEN NULL ELSE 'GenHlth' END,
    CASE WHEN MentHlth BETWEEN 0 AND 30 THEN NULL ELSE 'MentHlth' END,
    CASE WHEN PhysHlth BETWEEN 0 AND 30 THEN NULL ELSE 'PhysHlth' END,
    CASE WHEN HighBP IN (0, 1) THEN NULL ELSE 'HighBP' END,
    CASE WHEN HighChol IN (0, 1) THEN NULL ELSE 'HighChol' END,
    CASE WHEN CholCheck IN (0, 1) THEN NULL ELSE 'CholCheck' END,
    CASE WHEN Smoker IN (0, 1) THEN NULL ELSE 'Smoker' END,
    CASE WHEN Stroke IN (0, 1) THEN NULL ELSE 'Stroke' END,
    CASE WHEN HeartDiseaseorAttack IN (0, 1) THEN NULL ELSE 'HeartDiseaseorAttack' END,
    CASE WHEN PhysActivity IN (0, 1) THEN NULL ELSE 'PhysActivity' END,
    CASE WHEN Fruits IN (0, 1) THEN NULL ELSE 'Fruits' END,
    CASE WHEN Veggies IN (0, 1) THEN NULL ELSE 'Veggies' END,
    CASE WHEN HvyAlcoholConsump IN (0, 1) THEN NULL ELSE 'HvyAlcoholConsump' END,
    CASE WHEN AnyHealthcare IN (0, 1) THEN NULL ELSE 'AnyHealthcare' END,
    CASE WHEN NoDocbcCost IN (0, 1) THEN NULL ELSE 'NoDocbcCost' END,
    CASE WHEN DiffWalk IN (0, 1) THEN NULL ELSE 'DiffWalk' END
  ], lambda x: x IS NOT NULL) AS failed
  FROM intake_submissions
)
SELECT submission_id, len(failed) = 0 AS is_valid, failed FROM f
"""

# Every survey row scored by the stored logistic model lr_2016a: standardised
# features are clipped to their non-null bounds first; a missing feature gives NULL.
_LOGISTIC_SCORES = """
WITH s AS (
  SELECT row_number() OVER () AS rid, response_id, interview_date, state_code,
         CASE WHEN isnan(Diabetes_binary) THEN NULL ELSE CAST(Diabetes_binary AS BIGINT) END AS y,
         Age, Sex, Education, Income, GenHlth, HighBP, HighChol, Smoker, PhysActivity,
         CASE WHEN isnan(BMI) THEN NULL ELSE BMI END AS BMI,
         CASE WHEN isnan(PhysHlth) THEN NULL ELSE PhysHlth END AS PhysHlth,
         CASE WHEN isnan(MentHlth) THEN NULL ELSE MentHlth END AS MentHlth
  FROM survey_responses
), u AS (
  SELECT rid, feature, x FROM (
    SELECT rid, CAST(Age AS DOUBLE) AS Age, CAST(Sex AS DOUBLE) AS Sex, CAST(Education AS DOUBLE) AS Education,
           CAST(Income AS DOUBLE) AS Income, CAST(GenHlth AS DOUBLE) AS GenHlth, CAST(HighBP AS DOUBLE) AS HighBP,
           CAST(HighChol AS DOUBLE) AS HighChol, CAST(Smoker AS DOUBLE) AS Smoker,
           CAST(PhysActivity AS DOUBLE) AS PhysActivity, BMI, PhysHlth, MentHlth
    FROM s
  ) UNPIVOT INCLUDE NULLS (x FOR feature IN (Age, Sex, Education, Income, GenHlth, HighBP, HighChol, Smoker,
                                            PhysActivity, BMI, PhysHlth, MentHlth))
), p AS (SELECT * FROM model_params WHERE model_id = 'lr_2016a'),
terms AS (
  SELECT u.rid, p.coefficient * CASE
      WHEN u.x IS NULL THEN NULL
      WHEN p.center IS NOT NULL AND p.scale IS NOT NULL
      THEN (least(greatest(u.x, coalesce(p.clip_low, u.x)), coalesce(p.clip_high, u.x)) - p.center) / p.scale
      ELSE u.x END AS t
  FROM u JOIN p USING (feature)
), z AS (
  SELECT rid, CASE WHEN COUNT(t) = COUNT(*) THEN SUM(t) END
              + (SELECT coefficient FROM p WHERE feature = '__intercept__') AS z
  FROM terms GROUP BY rid
), scored AS (
  SELECT s.*, 1 / (1 + exp(-z.z)) AS probability FROM s JOIN z USING (rid)
)
"""

# response_id, probability and label at 0.5 of the stored logistic model.
SCORE_LOGISTIC_SQL = _LOGISTIC_SCORES + """
SELECT response_id, probability, CAST(CASE WHEN probability IS NULL THEN NULL WHEN probability >= 0.5 THEN 1 ELSE 0 END
                                      AS BIGINT) AS label
FROM scored
"""

# Counts by (actual, predicted) at 0.5 of the stored logistic model, zero cells included.
CONFUSION_MATRIX_SQL = _LOGISTIC_SCORES + """
, cells AS (SELECT a.actual, b.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted))
SELECT CAST(c.actual AS BIGINT) AS actual, CAST(c.predicted AS BIGINT) AS predicted, COUNT(x.y) AS n
FROM cells c LEFT JOIN (
  SELECT y, CASE WHEN probability >= 0.5 THEN 1 ELSE 0 END AS pr FROM scored WHERE y IS NOT NULL AND probability IS NOT NULL
) x ON x.y = c.actual AND x.pr = c.predicted
GROUP BY c.actual, c.predicted
"""

# Confusion counts, accuracy and positive-class precision, recall and F1 at 0.5.
CLASSIFICATION_METRICS_SQL = _LOGISTIC_SCORES + """
, c AS (
  SELECT COUNT(*) FILTER (WHERE y = 1 AND probability >= 0.5) AS tp,
         COUNT(*) FILTER (WHERE y = 0 AND probability >= 0.5) AS fp,
         COUNT(*) FILTER (WHERE y = 1 AND probability < 0.5) AS fn,
         COUNT(*) FILTER (WHERE y = 0 AND probability < 0.5) AS tn
  FROM scored WHERE y IS NOT NULL AND probability IS NOT NULL
), m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c
)
SELECT tp, fp, fn, tn, CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0 END AS accuracy,
       precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM m
"""

# Exact ROC AUC: positive-over-negative pairs, ties counting half, from score counts.
ROC_AUC_SQL = _LOGISTIC_SCORES + """
, sc AS (
  SELECT probability AS p, COUNT(*) FILTER (WHERE y = 1) AS pos, COUNT(*) FILTER (WHERE y = 0) AS neg
  FROM scored WHERE y IS NOT NULL AND probability IS NOT NULL GROUP BY probability
), r AS (
  SELECT pos, neg, SUM(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below FROM sc
)
SELECT CAST(SUM(pos) AS BIGINT) AS positives, CAST(SUM(neg) AS BIGINT) AS negatives,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN SUM(pos * coalesce(neg_below, 0) + 0.5 * pos * neg) / (SUM(pos) * SUM(neg)) END AS roc_auc
FROM r
"""

# Each stored model's latest saved Youden threshold (ties: highest), else 0.5.
OPERATING_POINT_LOOKUP_SQL = """
WITH m AS (SELECT DISTINCT model_id FROM model_params),
o AS (
  SELECT model_id, threshold,
         row_number() OVER (PARTITION BY model_id ORDER BY saved_at DESC, threshold DESC) AS k
  FROM operating_points WHERE criterion = 'youden' AND threshold IS NOT NULL AND NOT isnan(threshold)
)
SELECT m.model_id, coalesce(o.threshold, 0.5) AS threshold, CASE WHEN o.threshold IS NULL THEN 'default' ELSE 'stored' END AS source
FROM m LEFT JOIN o ON o.model_id = m.model_id AND o.k = 1
"""

# Duplicate primary keys per star table and orphan foreign keys per dimension.
STAR_INTEGRITY_SQL = """
WITH d AS (
  SELECT 'fact_patient_health' AS table_name, PatientID AS k, COUNT(*) AS c FROM fact_patient_health GROUP BY PatientID
  UNION ALL SELECT 'dim_demographic', DemographicKey, COUNT(*) FROM dim_demographic GROUP BY DemographicKey
  UNION ALL SELECT 'dim_lifestyle', LifestyleKey, COUNT(*) FROM dim_lifestyle GROUP BY LifestyleKey
  UNION ALL SELECT 'dim_health_status', HealthStatusKey, COUNT(*) FROM dim_health_status GROUP BY HealthStatusKey
  UNION ALL SELECT 'dim_medical_history', MedicalHistoryKey, COUNT(*) FROM dim_medical_history GROUP BY MedicalHistoryKey
  UNION ALL SELECT 'dim_healthcare_access', HealthcareAccessKey, COUNT(*) FROM dim_healthcare_access
  GROUP BY HealthcareAccessKey
), o AS (
  SELECT 'dim_demographic' AS table_name, f.DemographicKey AS k FROM fact_patient_health f
  WHERE f.DemographicKey NOT IN (SELECT DemographicKey FROM dim_demographic)
  UNION ALL SELECT 'dim_lifestyle', f.LifestyleKey FROM fact_patient_health f
  WHERE f.LifestyleKey NOT IN (SELECT LifestyleKey FROM dim_lifestyle)
  UNION ALL SELECT 'dim_health_status', f.HealthStatusKey FROM fact_patient_health f
  WHERE f.HealthStatusKey NOT IN (SELECT HealthStatusKey FROM dim_health_status)
  UNION ALL SELECT 'dim_medical_history', f.MedicalHistoryKey FROM fact_patient_health f
  WHERE f.MedicalHistoryKey NOT IN (SELECT MedicalHistoryKey FROM dim_medical_history)
  UNION ALL SELECT 'dim_healthcare_access', f.HealthcareAccessKey FROM fact_patient_health f
  WHERE f.HealthcareAccessKey NOT IN (SELECT HealthcareAccessKey FROM dim_healthcare_access)
), tables AS (
  SELECT * FROM (VALUES ('fact_patient_health'), ('dim_demographic'), ('dim_lifestyle'), ('dim_health_status'),
                        ('dim_medical_history'), ('dim_healthcare_access')) t(table_name)
)
SELECT t.table_name, 'duplicate_key' AS "check",
       CAST(COUNT(d.k) AS BIGINT) AS bad_keys, CAST(coalesce(SUM(d.c), 0) AS BIGINT) AS rows_affected
FROM tables t LEFT JOIN d ON d.table_name = t.table_name AND d.c > 1 GROUP BY t.table_name
UNION ALL
SELECT t.table_name, 'orphan_key', CAST(COUNT(DISTINCT o.k) AS BIGINT), CAST(COUNT(o.k) AS BIGINT)
FROM tables t LEFT JOIN o ON o.table_name = t.table_name WHERE t.table_name <> 'fact_patient_health'
GROUP BY t.table_name
"""

# The stored fact inner-joined to its five dimensions, as stored.
FLATTEN_STAR_SQL = """
SELECT f.PatientID, d.Age, d.Sex, d.Education, d.Income, l.Smoker, l.PhysActivity, l.Fruits, l.Veggies,
       l.HvyAlcoholConsump, h.GenHlth, h.MentHlth, h.PhysHlth, h.DiffWalk, m.HighBP, m.HighChol, m.CholCheck,
       m.Stroke, m.HeartDiseaseorAttack, a.AnyHealthcare, a.NoDocbcCost, f.BMI, f.Diabetes_binary
FROM fact_patient_health f
JOIN dim_demographic d USING (DemographicKey)
JOIN dim_lifestyle l USING (LifestyleKey)
JOIN dim_health_status h USING (HealthStatusKey)
JOIN dim_medical_history m USING (MedicalHistoryKey)
JOIN dim_healthcare_access a USING (HealthcareAccessKey)
"""

# Exact interpolated 0.01 / 0.99 quantiles of each measure, NaN read as missing.
QUANTILE_BOUNDS_SQL = """
WITH t AS (
  SELECT CASE WHEN isnan(BMI) THEN NULL ELSE BMI END AS BMI,
         CASE WHEN isnan(MentHlth) THEN NULL ELSE MentHlth END AS MentHlth,
         CASE WHEN isnan(PhysHlth) THEN NULL ELSE PhysHlth END AS PhysHlth
  FROM survey_responses
)
SELECT 'BMI' AS "column", quantile_cont(BMI, 0.01) AS low, quantile_cont(BMI, 0.99) AS high FROM t
UNION ALL SELECT 'MentHlth', quantile_cont(MentHlth, 0.01), quantile_cont(MentHlth, 0.99) FROM t
UNION ALL SELECT 'PhysHlth', quantile_cont(PhysHlth, 0.01), quantile_cont(PhysHlth, 0.99) FROM t
"""

# Per (Age, HighBP, HighChol, Smoker) group: rows, actual rate, mean probability of
# the stored logistic model and its positive rate at 0.5; NULL is a group value.
GROUP_PREDICTION_STATS_SQL = _LOGISTIC_SCORES + """
SELECT CAST(Age AS BIGINT) AS Age, CAST(HighBP AS BIGINT) AS HighBP, CAST(HighChol AS BIGINT) AS HighChol,
       CAST(Smoker AS BIGINT) AS Smoker, COUNT(*) AS n, AVG(y) AS actual_rate, AVG(probability) AS pred_proba_mean,
       AVG(CASE WHEN probability IS NULL THEN NULL WHEN probability >= 0.5 THEN 1.0 ELSE 0.0 END) AS pred_label_rate
FROM scored
GROUP BY CAST(Age AS BIGINT), CAST(HighBP AS BIGINT), CAST(HighChol AS BIGINT), CAST(Smoker AS BIGINT)
"""

# Count, mean, sample std, min, interpolated quartiles and max of each survey column.
DESCRIBE_NUMERIC_SQL = """
WITH v AS (
  UNPIVOT (
    SELECT Diabetes_binary, HighBP, HighChol, CholCheck, BMI, Smoker, Stroke, HeartDiseaseorAttack, PhysActivity,
           Fruits, Veggies, HvyAlcoholConsump, AnyHealthcare, NoDocbcCost, GenHlth, MentHlth, PhysHlth, DiffWalk,
           Sex, Age, Education, Income
    FROM survey_responses
  ) ON COLUMNS(*) INTO NAME "column" VALUE x
)
SELECT "column", COUNT(x) AS count, AVG(x) AS mean, stddev_samp(x) AS std, MIN(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, MAX(x) AS max
FROM v WHERE NOT isnan(x) GROUP BY "column"
"""

def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL."""
    return {
        "class_weights": CLASS_WEIGHTS_SQL,
        "class_balance": CLASS_BALANCE_SQL,
        "iceberg_total": ICEBERG_TOTAL_SQL,
        "iceberg_cube": ICEBERG_CUBE_SQL,
        "iceberg_groups": ICEBERG_GROUPS_SQL,
        "value_distribution": VALUE_DISTRIBUTION_SQL,
        "crosstab_by_target": CROSSTAB_BY_TARGET_SQL,
        "age_band": AGE_BAND_SQL,
        "derive_bmi": DERIVE_BMI_SQL,
        "body_score": BODY_SCORE_SQL,
        "cardio_score": CARDIO_SCORE_SQL,
        "lifestyle_score": LIFESTYLE_SCORE_SQL,
        "validate_intake": VALIDATE_INTAKE_SQL,
        "score_logistic": SCORE_LOGISTIC_SQL,
        "confusion_matrix": CONFUSION_MATRIX_SQL,
        "classification_metrics": CLASSIFICATION_METRICS_SQL,
        "roc_auc": ROC_AUC_SQL,
        "operating_point_lookup": OPERATING_POINT_LOOKUP_SQL,
        "star_integrity": STAR_INTEGRITY_SQL,
        "flatten_star": FLATTEN_STAR_SQL,
        "quantile_bounds": QUANTILE_BOUNDS_SQL,
        "group_prediction_stats": GROUP_PREDICTION_STATS_SQL,
        "describe_numeric": DESCRIBE_NUMERIC_SQL,
    }
