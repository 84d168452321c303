-- Both areas as means over the positives: of the precision there, and of the negatives outranked.
-- uses: scored_outcomes
WITH ranked AS (
    SELECT *, avg(readmitted_30d) OVER (model ORDER BY risk_probability DESC) AS precision_here,
        (sum(1 - readmitted_30d) OVER (model ORDER BY risk_probability)
            - sum(1 - readmitted_30d) OVER (PARTITION BY model_name, model_version, risk_probability) / 2)
            / nullif(sum(1 - readmitted_30d) OVER model, 0) AS outranked
    FROM scored_outcomes
    WINDOW model AS (PARTITION BY model_name, model_version)
)
SELECT model_name, model_version, count(*) AS row_count, sum(readmitted_30d)::BIGINT AS positives,
    coalesce(avg(precision_here) FILTER (readmitted_30d = 1), 0) AS pr_auc,
    avg(outranked) FILTER (readmitted_30d = 1) AS roc_auc
FROM ranked
GROUP BY ALL
