WITH counted (dataset, width, key, checked, gaps, keys) AS (
    SELECT 'patients', 8, 'subject_id', count(*), count(*) - count(subject_id), count(DISTINCT [subject_id])
    FROM patients
    UNION ALL
    SELECT 'admissions', 18, 'hadm_id', count(*), count(*) - count(hadm_id), count(DISTINCT [hadm_id])
    FROM admissions
    UNION ALL
    SELECT 'diagnoses_icd', 5, 'subject_id,hadm_id,seq_num', count(*),
        count(*) - count(subject_id & hadm_id & seq_num), count(DISTINCT [subject_id, hadm_id, seq_num])
    FROM diagnoses_icd
    UNION ALL
    SELECT 'labevents', 10, 'labevent_id', count(*), count(*) - count(labevent_id), count(DISTINCT [labevent_id])
    FROM labevents
    UNION ALL
    SELECT 'prescriptions', 8, 'subject_id,hadm_id', count(*),
        count(*) - count(subject_id & hadm_id), count(DISTINCT [subject_id, hadm_id])
    FROM prescriptions
)
SELECT dataset, key, checked AS row_count, width AS column_count, gaps AS null_key_rows,
    checked - keys AS duplicate_rows
FROM counted
