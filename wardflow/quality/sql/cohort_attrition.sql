-- uses: judged_admissions, silver_patients
WITH stages (stage, fate) AS (
    VALUES (1, 'invalid'), (2, 'duplicate'), (3, 'no_patient'), (4, 'died'), (5, 'eligible')
), fates AS (
    SELECT subject_id, CASE
        WHEN rejection_reason = 'INVALID_ADMISSION_DOMAIN' THEN 1
        WHEN rejection_reason = 'DUPLICATE_HADM_ID' THEN 2
        WHEN subject_id NOT IN (SELECT subject_id FROM silver_patients) THEN 3
        WHEN hospital_expire_flag = 1 THEN 4
        ELSE 5
    END AS reached
    FROM judged_admissions
)
SELECT stage, fate, count(*) FILTER (reached = stage) AS row_count,
    count(DISTINCT subject_id) FILTER (reached = stage) AS patients,
    count(*) FILTER (reached > least(stage, 4)) AS remaining
FROM stages LEFT JOIN fates ON reached >= stage
GROUP BY stage, fate
