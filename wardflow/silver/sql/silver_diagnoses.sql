WITH codes AS (
    SELECT subject_id, hadm_id, seq_num, upper(regexp_replace(icd_code, '[ .]', '', 'g')) AS icd_code,
        icd_version, count(*) AS copies
    FROM diagnoses_icd
    WHERE regexp_full_match(regexp_replace(icd_code, '[ .]', '', 'g'), '[A-Za-z0-9]{3,7}')
        AND subject_id IS NOT NULL AND hadm_id IS NOT NULL AND seq_num IS NOT NULL
        AND icd_version IN (9, 10)
    GROUP BY ALL
)
SELECT * FROM codes QUALIFY count(*) OVER (PARTITION BY subject_id, hadm_id, seq_num) = 1
