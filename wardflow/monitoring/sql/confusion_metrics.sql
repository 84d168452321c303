-- uses: threshold_search
WITH models AS (
    SELECT model_name, model_version, count(*) FILTER (readmitted_30d = 0) AS negatives,
        avg(pow(risk_probability - readmitted_30d, 2)) AS brier_score
    FROM scored_outcomes
    GROUP BY ALL
)
SELECT model_name, model_version, threshold_percent, negatives - false_positives AS true_negatives,
    false_positives, false_negatives, true_positives,
    true_positives / greatest(true_positives + false_positives, 1) AS precision,
    true_positives / greatest(true_positives + false_negatives, 1) AS recall,
    true_negatives / greatest(negatives, 1) AS specificity, f1, brier_score
FROM threshold_search JOIN models USING (model_name, model_version)
WHERE chosen
