-- uses: scored_outcomes
WITH offered AS (
    SELECT *, unnest(range(10))::INT AS band FROM scored_outcomes
), placed AS (
    SELECT *, risk_probability >= band / 10 AND (risk_probability < (band + 1) / 10 OR band = 9) AS inside
    FROM offered
)
SELECT model_name, model_version, band, count(*) FILTER (inside) AS row_count,
    count(*) FILTER (inside AND readmitted_30d = 1) AS positives,
    avg(risk_probability) FILTER (inside) AS mean_probability,
    avg(readmitted_30d) FILTER (inside) AS observed_rate
FROM placed
GROUP BY ALL
