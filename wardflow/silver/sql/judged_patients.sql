-- Every raw patient row with the reason that Silver rejects it, or null.
WITH checked AS (
    SELECT *, coalesce(subject_id IS NOT NULL AND anchor_year IS NOT NULL
        AND gender IN ('M', 'F') AND anchor_age BETWEEN 0 AND 120, false) AS valid
    FROM patients
)
SELECT * EXCLUDE (valid), CASE
    WHEN NOT valid THEN 'INVALID_PATIENT_DOMAIN'
    WHEN row_number() OVER (PARTITION BY valid, subject_id ORDER BY ingested_at DESC, src_seq DESC) > 1
        THEN 'DUPLICATE_SUBJECT_ID'
END AS rejection_reason
FROM checked
