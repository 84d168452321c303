-- uses: readmission_features, silver_prescriptions
SELECT stay.hadm_id, count(drug) AS order_count, count(DISTINCT drug) AS distinct_drugs,
    coalesce(list_sort(list(DISTINCT drug) FILTER (
        drug IS NOT NULL AND (stoptime IS NULL OR stoptime > prediction_cutoff))), []) AS running_drugs,
    max(starttime) AS last_order_at
FROM readmission_features AS stay
LEFT JOIN silver_prescriptions AS given
    ON stay.subject_id = given.subject_id AND stay.hadm_id = given.hadm_id AND starttime <= prediction_cutoff
GROUP BY stay.hadm_id
