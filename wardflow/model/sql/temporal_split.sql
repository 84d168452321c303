-- uses: readmission_features
WITH people AS (
    SELECT subject_id, min(prediction_cutoff) AS first_cutoff, count(*) AS admissions,
        sum(readmitted_30d)::BIGINT AS positives
    FROM readmission_features
    GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (ORDER BY first_cutoff, subject_id) AS position, count(*) OVER () AS n,
        greatest(1, round_even(15 * count(*) OVER () / 100, 0)) AS m
    FROM people
)
SELECT * EXCLUDE (n, m),
    CASE WHEN position > n - m THEN 'test' WHEN position > n - 2 * m THEN 'validation' ELSE 'train' END AS split
FROM placed
