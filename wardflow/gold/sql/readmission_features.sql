-- uses: silver_patients, silver_admissions
WITH stays AS (
    SELECT *, timezone('UTC', admittime)::DATE AS admit_day, timezone('UTC', dischtime)::DATE AS discharge_day
    FROM silver_admissions JOIN silver_patients USING (subject_id)
), ordered AS (
    SELECT *, row_number() OVER history - 1 AS earlier, lead(admit_day) OVER history - discharge_day AS gap
    FROM stays
    WINDOW history AS (PARTITION BY subject_id ORDER BY admittime, hadm_id)
)
SELECT subject_id, hadm_id, dischtime AS prediction_cutoff, gender, admission_type, insurance,
    anchor_age + year(admit_day) - anchor_year AS age_at_admission,
    (discharge_day - admit_day)::INT AS length_of_stay_days,
    earlier AS prior_admissions,
    coalesce(gap BETWEEN 0 AND 30, false)::INT AS readmitted_30d,
    gap::INT AS days_to_next_admission
FROM ordered
WHERE hospital_expire_flag = 0
