-- uses: readmission_features, silver_labevents
WITH known AS (
    SELECT stay.hadm_id, stay.subject_id, labevent_id, known_at, flag,
        epoch_us(prediction_cutoff) - epoch_us(known_at) < 30 * 86400000000 AS recent
    FROM readmission_features AS stay
    LEFT JOIN silver_labevents AS lab ON stay.subject_id = lab.subject_id AND known_at <= prediction_cutoff
)
SELECT hadm_id, subject_id, count(*) FILTER (recent) AS labs_30d,
    count(*) FILTER (recent AND flag = 'abnormal') AS abnormal_30d,
    max(known_at) AS last_known_at,
    arg_max(labevent_id, (known_at, labevent_id)) AS last_labevent_id
FROM known
GROUP BY ALL
