-- uses: judged_admissions
SELECT hadm_id, src_seq, subject_id, admittime, dischtime, admission_type, insurance, hospital_expire_flag,
    ingested_at, count(*) OVER stay AS versions, min(ingested_at) OVER stay AS first_ingested_at
FROM judged_admissions
WHERE rejection_reason IS DISTINCT FROM 'INVALID_ADMISSION_DOMAIN'
WINDOW stay AS (PARTITION BY hadm_id)
QUALIFY rejection_reason IS NULL
