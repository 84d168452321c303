-- uses: silver_admissions
SELECT 'admission-' || hadm_id AS document_id,
    'Hospital admission type ' || coalesce(admission_type, 'unknown')
        || '. Admission location ' || coalesce(admission_location, 'unknown')
        || '. Discharge location ' || coalesce(discharge_location, 'unknown')
        || '. Insurance ' || coalesce(insurance, 'unknown')
        || '. Race ' || coalesce(race, 'unknown')
        || '. Admitted ' || strftime(timezone('UTC', admittime), '%Y-%m-%d %H:%M:%S')
        || ' and discharged ' || strftime(timezone('UTC', dischtime), '%Y-%m-%d %H:%M:%S') || '.' AS text,
    'silver.admissions' AS source, subject_id, hadm_id, admission_type
FROM silver_admissions
