WITH measured AS (
    SELECT request_id, length(query_text)::INT AS text_length, coalesce(result_limit, 5) AS effective_limit,
        coalesce(regexp_matches(query_text, '[^\t-\r\x{85}\pZ]'), false) AS worded
    FROM search_requests
)
SELECT * EXCLUDE (worded),
    worded AND text_length BETWEEN 2 AND 1000 AND effective_limit BETWEEN 1 AND 20 AS search_valid,
    worded AND text_length BETWEEN 2 AND 2000 AS agent_valid
FROM measured
