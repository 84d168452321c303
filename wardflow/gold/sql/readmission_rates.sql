-- uses: readmission_features
WITH memberships AS (
    SELECT *, unnest(['gender', 'admission_type', 'insurance', 'discharge_month', 'all']) AS dimension,
        unnest([gender, admission_type, insurance,
            strftime(timezone('UTC', prediction_cutoff), '%Y-%m'), 'all']) AS group_value
    FROM readmission_features
)
SELECT dimension, group_value, count(*) AS admissions, count(DISTINCT subject_id) AS patients,
    sum(readmitted_30d)::BIGINT AS readmissions, avg(readmitted_30d) AS readmission_rate,
    avg(length_of_stay_days) AS mean_stay_days
FROM memberships
GROUP BY ALL
