-- uses: temporal_split
WITH train AS (
    FROM readmission_features JOIN temporal_split USING (subject_id) WHERE split = 'train'
), numbers AS (
    SELECT unnest(['age_at_admission', 'length_of_stay_days', 'prior_admissions']) AS feature,
        unnest([age_at_admission, length_of_stay_days, prior_admissions])::DOUBLE AS number
    FROM train
), texts AS (
    SELECT unnest(['gender', 'admission_type', 'insurance']) AS feature,
        unnest([gender, admission_type, insurance]) AS text
    FROM train
)
SELECT feature, count(*) - count(number) AS null_values, median(number) AS median, avg(number) AS mean,
    coalesce(nullif(stddev_pop(number), 0), 1) AS scale, NULL::VARCHAR AS fill_text, NULL::VARCHAR[] AS categories
FROM numbers
GROUP BY feature
UNION ALL
SELECT feature, sum(if(text IS NULL, uses, 0))::BIGINT, NULL, NULL, NULL,
    first(text ORDER BY uses DESC, text) FILTER (text IS NOT NULL),
    coalesce(list(text ORDER BY text) FILTER (text IS NOT NULL), [])
FROM (SELECT feature, text, count(*) AS uses FROM texts GROUP BY ALL)
GROUP BY feature
