-- uses: patient_360
SELECT (row_number() OVER (ORDER BY subject_id))::INT AS position, subject_id, gender, anchor_age,
    admission_count, strftime(timezone('UTC', latest_discharge_at), '%Y-%m-%d') AS last_discharge
FROM patient_360
ORDER BY subject_id
LIMIT 20
