-- uses: silver_patients, silver_admissions
WITH children AS (
    SELECT 'diagnoses_icd' AS dataset, subject_id, hadm_id FROM diagnoses_icd
    UNION ALL SELECT 'labevents', subject_id, hadm_id FROM labevents
    UNION ALL SELECT 'prescriptions', subject_id, hadm_id FROM prescriptions
), classes AS (
    SELECT dataset, CASE
        WHEN child.subject_id IS NULL THEN 1
        WHEN person.subject_id IS NULL THEN 2
        WHEN child.hadm_id IS NULL THEN 3
        WHEN stay.hadm_id IS NULL THEN 4
        WHEN stay.subject_id <> child.subject_id THEN 5
        ELSE 6
    END AS class
    FROM children AS child
    LEFT JOIN silver_patients AS person ON person.subject_id = child.subject_id
    LEFT JOIN silver_admissions AS stay ON stay.hadm_id = child.hadm_id
)
SELECT dataset, count(class) AS records_checked, count(*) FILTER (class = 1) AS null_subject,
    count(*) FILTER (class = 2) AS unknown_patient, count(*) FILTER (class = 3) AS no_stay,
    count(*) FILTER (class = 4) AS unknown_stay, count(*) FILTER (class = 5) AS wrong_patient,
    count(*) FILTER (class = 6) AS linked
FROM (SELECT unnest(['diagnoses_icd', 'labevents', 'prescriptions']) AS dataset)
LEFT JOIN classes USING (dataset)
GROUP BY ALL
