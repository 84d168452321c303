-- uses: preprocessing_constants
WITH factors AS (
    SELECT hadm_id, split, readmitted_30d,
        count(*) OVER (PARTITION BY split) / (2 * count(*) OVER (PARTITION BY split, readmitted_30d)) AS weight,
        unnest(range(6)) AS place,
        unnest(['age_at_admission', 'length_of_stay_days', 'prior_admissions',
            'gender', 'admission_type', 'insurance']) AS feature,
        unnest([age_at_admission, length_of_stay_days, prior_admissions]) AS number,
        unnest([NULL, NULL, NULL, gender, admission_type, insurance]) AS text
    FROM readmission_features JOIN temporal_split USING (subject_id)
), prepared AS (
    SELECT *, (coalesce(number, median) - mean) / scale AS scaled, coalesce(text, fill_text) AS filled
    FROM factors JOIN preprocessing_constants USING (feature)
)
SELECT hadm_id, split, readmitted_30d, max(scaled) FILTER (place = 0) AS age_scaled,
    max(scaled) FILTER (place = 1) AS stay_scaled, max(scaled) FILTER (place = 2) AS prior_scaled,
    coalesce(list(feature || '=' || filled ORDER BY place) FILTER (list_contains(categories, filled)), [])
        AS indicators,
    max(weight) FILTER (split = 'train') AS class_weight
FROM prepared
GROUP BY hadm_id, split, readmitted_30d
