WITH typed AS (
    SELECT * REPLACE (
        read_time(charttime) AS charttime,
        read_time(storetime) AS storetime,
        CASE WHEN isfinite(valuenum) THEN valuenum END AS valuenum
    )
    FROM labevents
), results AS (
    SELECT labevent_id, subject_id, hadm_id, itemid, charttime, storetime,
        greatest(charttime, storetime) AS known_at, valuenum, valueuom, flag, comments,
        count(*) AS copies
    FROM typed
    WHERE labevent_id IS NOT NULL AND subject_id IS NOT NULL AND itemid IS NOT NULL
        AND charttime IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM results QUALIFY count(*) OVER (PARTITION BY labevent_id) = 1
