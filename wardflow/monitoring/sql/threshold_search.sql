-- uses: scored_outcomes
WITH trials AS (
    SELECT *, unnest(range(10, 91))::INT AS threshold_percent FROM scored_outcomes
), counted AS (
    SELECT model_name, model_version, threshold_percent,
        count(*) FILTER (risk_probability >= threshold_percent / 100 AND readmitted_30d = 1) AS true_positives,
        count(*) FILTER (risk_probability >= threshold_percent / 100 AND readmitted_30d = 0) AS false_positives,
        count(*) FILTER (risk_probability < threshold_percent / 100 AND readmitted_30d = 1) AS false_negatives,
        2 * true_positives / greatest(2 * true_positives + false_positives + false_negatives, 1) AS f1
    FROM trials
    GROUP BY model_name, model_version, threshold_percent
)
SELECT *, row_number() OVER (PARTITION BY model_name, model_version ORDER BY f1 DESC, threshold_percent) = 1 AS chosen
FROM counted
