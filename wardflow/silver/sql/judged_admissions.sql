-- Every raw admission row with parsed times and the reason that Silver rejects it, or null.
WITH typed AS (
    SELECT * REPLACE (
        read_time(admittime) AS admittime,
        read_time(dischtime) AS dischtime,
        read_time(deathtime) AS deathtime,
        read_time(edregtime) AS edregtime,
        read_time(edouttime) AS edouttime
    )
    FROM admissions
), checked AS (
    SELECT *, coalesce(subject_id IS NOT NULL AND hadm_id IS NOT NULL
        AND dischtime >= admittime AND hospital_expire_flag IN (0, 1), false) AS valid
    FROM typed
)
SELECT * EXCLUDE (valid), CASE
    WHEN NOT valid THEN 'INVALID_ADMISSION_DOMAIN'
    WHEN row_number() OVER (PARTITION BY valid, hadm_id ORDER BY ingested_at DESC, src_seq DESC) > 1
        THEN 'DUPLICATE_HADM_ID'
END AS rejection_reason
FROM checked
