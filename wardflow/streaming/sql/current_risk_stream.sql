SELECT patient_id, risk_type, score_id, encounter_id, model_name, model_version, risk_probability,
    prediction_time, count(*) OVER patient AS scores_seen
FROM risk_scores
WHERE risk_probability BETWEEN 0 AND 1 AND NOT isnan(risk_probability)
WINDOW patient AS (PARTITION BY patient_id, risk_type)
QUALIFY row_number() OVER (patient ORDER BY prediction_time DESC, score_id DESC) = 1
