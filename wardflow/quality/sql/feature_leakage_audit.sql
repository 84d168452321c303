-- uses: readmission_features, silver_labevents, silver_prescriptions
WITH facts AS (
    SELECT 'labevents' AS source, subject_id, hadm_id, known_at FROM silver_labevents
    UNION ALL SELECT 'prescriptions', subject_id, hadm_id, starttime FROM silver_prescriptions
)
SELECT source, hadm_id, subject_id, prediction_cutoff, count(*) AS linked_rows,
    count(*) FILTER (known_at > prediction_cutoff) AS late_rows,
    min(known_at) FILTER (known_at > prediction_cutoff) AS first_late_at,
    max(known_at) AS last_late_at
FROM facts JOIN readmission_features USING (subject_id, hadm_id)
GROUP BY source, hadm_id, subject_id, prediction_cutoff
HAVING late_rows > 0
