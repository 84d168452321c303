-- uses: readmission_features, silver_diagnoses
WITH stays AS (
    SELECT subject_id, hadm_id, row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS place
    FROM silver_admissions
), coded AS (
    SELECT *, icd_version || ':' || icd_code AS code FROM silver_diagnoses JOIN stays USING (subject_id, hadm_id)
), own AS (
    SELECT hadm_id, count(*) AS diagnoses, count(DISTINCT code) AS codes,
        arg_min(icd_code, seq_num) AS primary_code, arg_min(icd_version, seq_num) AS primary_version
    FROM coded
    GROUP BY ALL
), onsets AS (
    SELECT subject_id, code, min(place) AS onset FROM coded GROUP BY ALL
), history AS (
    SELECT hadm_id, count(*) FILTER (onset < place) AS prior_codes, count(*) FILTER (onset = place) AS new_codes
    FROM stays LEFT JOIN onsets USING (subject_id)
    GROUP BY ALL
)
SELECT hadm_id, coalesce(diagnoses, 0) AS diagnosis_count, coalesce(codes, 0) AS distinct_codes,
    primary_code, primary_version, prior_codes, new_codes
FROM readmission_features JOIN history USING (hadm_id) LEFT JOIN own USING (hadm_id)
