-- uses: page_visits
SELECT search_id, coalesce(max(ending), if(count(*) = 20, 'PAGE_LIMIT', 'MISSING_PAGE')) AS outcome,
    count(*)::INT AS pages, arg_max(response_id, page_number) AS last_response_id,
    if(outcome IN ('COMPLETE', 'PAGE_LIMIT'), sum(entries), 0)::BIGINT AS resources
FROM page_visits
GROUP BY search_id
