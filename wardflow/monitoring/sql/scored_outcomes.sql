-- uses: readmission_features
SELECT model_name, model_version, hadm_id, subject_id, score_id, risk_probability, readmitted_30d
FROM risk_scores JOIN readmission_features ON encounter_id = hadm_id AND patient_id = subject_id
WHERE risk_type = 'readmission_30d' AND risk_probability BETWEEN 0 AND 1 AND NOT isnan(risk_probability)
QUALIFY row_number() OVER (
    PARTITION BY model_name, model_version, hadm_id ORDER BY prediction_time DESC, score_id DESC) = 1
