WITH keys AS (
    SELECT 'admissions_patients' AS relation, subject_id AS key_value, true AS is_parent FROM patients
    UNION ALL SELECT 'admissions_patients', subject_id, false FROM admissions
    UNION ALL SELECT 'labevents_admissions', hadm_id, true FROM admissions
    UNION ALL SELECT 'labevents_admissions', hadm_id, false FROM labevents
)
SELECT relation, key_value, count(*) FILTER (is_parent) AS parent_rows,
    count(*) FILTER (NOT is_parent) AS child_rows, child_rows * (parent_rows - 1) AS surplus_rows
FROM keys
WHERE key_value IS NOT NULL
GROUP BY relation, key_value
HAVING parent_rows > 1
