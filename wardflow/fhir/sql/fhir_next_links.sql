-- uses: checked_responses
WITH pages AS (
    SELECT *, nullif([json_extract_string(l, '$.url') FOR l IN links
        IF json_extract_string(l, '$.relation') = 'next'][1], '') AS next_url
    FROM checked_responses
    WHERE request_kind <> 'read' AND problem IS NULL
)
SELECT response_id, next_url, lower(next_url[:8]) = 'https://'
        AND regexp_extract(next_url[9:], '^[^/?#]*') = regexp_extract(base_url[9:], '^[^/?#]*') AS same_origin,
    len(resources)::INT AS entries
FROM pages
