-- uses: readmission_features, patient_360
WITH counted (layer, name, checked, filled, keys) AS (
    SELECT 'bronze', 'patients', count(*), count(subject_id), count(DISTINCT [subject_id]) FROM patients
    UNION ALL
    SELECT 'bronze', 'admissions', count(*), count(hadm_id), count(DISTINCT [hadm_id]) FROM admissions
    UNION ALL
    SELECT 'silver', 'silver_patients', count(*), count(subject_id), count(DISTINCT [subject_id])
    FROM silver_patients
    UNION ALL
    SELECT 'silver', 'silver_admissions', count(*), count(hadm_id), count(DISTINCT [hadm_id])
    FROM silver_admissions
    UNION ALL
    SELECT 'gold', 'patient_360', count(*), count(subject_id), count(DISTINCT [subject_id]) FROM patient_360
    UNION ALL
    SELECT 'gold', 'readmission_features', count(*), count(hadm_id), count(DISTINCT [hadm_id])
    FROM readmission_features
)
SELECT layer, 4 AS rules_checked, sum((filled < checked)::INT + (keys < checked)::INT)::INT AS rules_failed,
    sum(checked)::BIGINT AS records_checked, sum(2 * checked - filled - keys)::BIGINT AS records_failed,
    coalesce(list(name ORDER BY name) FILTER (least(filled, keys) < checked), []) AS failed_tables,
    rules_failed = 0 AS passed
FROM counted
GROUP BY layer
