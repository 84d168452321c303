-- uses: required_columns_check
WITH judged AS (
    SELECT file_id, dataset, coalesce(problem, if(passed, NULL, 'MISSING_COLUMNS')) AS failure
    FROM source_preflight LEFT JOIN required_columns_check USING (file_id, dataset)
)
SELECT file_id, dataset, if(failure IS NULL, 'SUCCESS', 'FAILED') AS status, failure,
    count(*) FILTER (failure IS NULL AND record_number > 0) AS records_processed
FROM judged LEFT JOIN file_lines USING (file_id)
GROUP BY file_id, dataset, failure
