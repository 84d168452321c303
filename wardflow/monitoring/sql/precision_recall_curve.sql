-- uses: scored_outcomes
WITH points AS (
    SELECT DISTINCT model_name, model_version, dense_rank() OVER descent AS point, risk_probability,
        (sum(readmitted_30d) OVER descent)::BIGINT AS true_positives,
        (sum(1 - readmitted_30d) OVER descent)::BIGINT AS false_positives
    FROM scored_outcomes
    WINDOW descent AS (PARTITION BY model_name, model_version ORDER BY risk_probability DESC)
)
SELECT *, true_positives / (true_positives + false_positives) AS precision,
    true_positives / greatest(max(true_positives) OVER model, 1) AS recall,
    false_positives / greatest(max(false_positives) OVER model, 1) AS false_positive_rate
FROM points
WINDOW model AS (PARTITION BY model_name, model_version)
