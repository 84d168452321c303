-- The key rules of the raw tables, without the run's id and time.
-- uses: dataset_profiles
WITH rules AS (
    SELECT *, unnest(['NOT_NULL', 'UNIQUE']) AS kind, unnest([null_key_rows, duplicate_rows]) AS failed
    FROM dataset_profiles
)
SELECT dataset, kind || '(' || key || ')' AS rule, if(failed = 0, 'PASS', 'FAIL') AS status,
    'CRITICAL' AS severity, row_count AS records_checked, failed AS records_failed,
    if(row_count = 0, 0, 100 * failed / row_count) AS failure_percentage
FROM rules
