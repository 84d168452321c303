-- uses: threshold_search
WITH members AS (
    SELECT model_name, model_version, risk_probability AS p, readmitted_30d AS y,
        risk_probability >= threshold_percent / 100 AS flagged,
        unnest(['gender', 'admission_type', 'insurance']) AS dimension,
        unnest([gender, admission_type, insurance]) AS group_value
    FROM scored_outcomes
    JOIN readmission_features USING (hadm_id, readmitted_30d)
    JOIN threshold_search USING (model_name, model_version)
    WHERE chosen
), ranked AS (
    SELECT *, avg(y) OVER (subgroup ORDER BY p DESC) AS precision_here,
        (sum(1 - y) OVER (subgroup ORDER BY p)
            - sum(1 - y) OVER (PARTITION BY model_name, model_version, dimension, group_value, p) / 2)
            / nullif(sum(1 - y) OVER subgroup, 0) AS outranked
    FROM members
    WINDOW subgroup AS (PARTITION BY model_name, model_version, dimension, group_value)
)
SELECT model_name, model_version, dimension, group_value, count(*) AS row_count, sum(y)::BIGINT AS positives,
    coalesce(avg(precision_here) FILTER (y = 1), 0) AS pr_auc,
    avg(outranked) FILTER (y = 1) AS roc_auc,
    coalesce(avg(y) FILTER (flagged), 0) AS precision,
    coalesce(avg(flagged::INT) FILTER (y = 1), 0) AS recall,
    avg(pow(p - y, 2)) AS brier_score
FROM ranked
GROUP BY ALL
