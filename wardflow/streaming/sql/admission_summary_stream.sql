-- uses: silver_admissions
SELECT subject_id, count(DISTINCT hadm_id) AS admission_count, min(admittime) AS first_admission_at,
    max(dischtime) AS latest_discharge_at, sum(hospital_expire_flag)::BIGINT AS in_hospital_death_count
FROM silver_admissions
GROUP BY ALL
