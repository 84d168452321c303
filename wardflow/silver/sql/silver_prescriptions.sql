WITH typed AS (
    SELECT * REPLACE (
        read_time(starttime) AS starttime,
        read_time(stoptime) AS stoptime,
        lower(trim(drug, ' ')) AS drug
    )
    FROM prescriptions
)
SELECT *, count(*) AS copies
FROM typed
WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL AND starttime IS NOT NULL AND drug <> ''
    AND (stoptime IS NULL OR stoptime >= starttime)
GROUP BY ALL
