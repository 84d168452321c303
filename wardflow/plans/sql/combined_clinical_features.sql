-- Every column of the combined feature table but its run id.
-- uses: readmission_features, diagnosis_features, medication_features, prior_lab_history, lab_trend_features
SELECT stay.* EXCLUDE (days_to_next_admission), coded.* EXCLUDE (hadm_id),
    order_count, distinct_drugs, running_drugs, labs_30d, abnormal_30d, tested.*
FROM readmission_features AS stay
JOIN diagnosis_features AS coded ON coded.hadm_id = stay.hadm_id
JOIN medication_features AS ordered ON ordered.hadm_id = stay.hadm_id
JOIN prior_lab_history AS history ON history.hadm_id = stay.hadm_id,
LATERAL (
    SELECT count(*) AS lab_tests, coalesce(sum(result_count), 0)::BIGINT AS lab_results,
        coalesce(sum(abnormal_count), 0)::BIGINT AS abnormal_results
    FROM lab_trend_features AS trend
    WHERE trend.hadm_id = stay.hadm_id
) AS tested
