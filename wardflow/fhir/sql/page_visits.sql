-- The first twenty pages that each search can reach, with the reason to stop at each, if any.
-- uses: fhir_next_links
WITH RECURSIVE pages AS (
    SELECT response_id, call_id, url, request_kind, next_url, entries,
        response_id = max(response_id) OVER (PARTITION BY call_id, url) AS is_last_fetch,
        coalesce(problem, CASE WHEN next_url IS NULL THEN 'COMPLETE' WHEN NOT same_origin THEN 'LEFT_ORIGIN' END)
            AS ending
    FROM checked_responses LEFT JOIN fhir_next_links USING (response_id)
    WHERE request_kind <> 'read'
), visits AS (
    SELECT response_id AS search_id, 1 AS page_number, * FROM pages WHERE request_kind = 'search'
    UNION ALL
    SELECT search_id, page_number + 1, pages.*
    FROM visits JOIN pages ON pages.call_id = visits.call_id AND pages.url = visits.next_url
    WHERE pages.is_last_fetch AND visits.ending IS NULL AND page_number < 20
)
SELECT search_id, page_number, response_id, entries, ending FROM visits
