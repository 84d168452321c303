-- uses: readmission_features, silver_labevents
SELECT hadm_id, itemid, count(*) AS result_count, count(*) FILTER (flag = 'abnormal') AS abnormal_count,
    first(valuenum ORDER BY charttime, labevent_id) AS first_value,
    last(valuenum ORDER BY charttime, labevent_id) AS last_value,
    min(valuenum) AS min_value, max(valuenum) AS max_value, avg(valuenum) AS mean_value,
    (last_value - first_value)
        / (nullif(epoch_us(max(charttime)) - epoch_us(min(charttime)), 0) / 86400e6) AS change_per_day
FROM silver_labevents JOIN readmission_features USING (subject_id, hadm_id)
WHERE valuenum IS NOT NULL AND known_at <= prediction_cutoff
GROUP BY hadm_id, itemid
