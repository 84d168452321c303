-- uses: silver_admissions
SELECT subject_id,
    row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS position,
    count(*) OVER (PARTITION BY subject_id) AS timeline_length,
    hadm_id, admittime, dischtime, admission_type, admission_location, discharge_location,
    hospital_expire_flag
FROM silver_admissions
