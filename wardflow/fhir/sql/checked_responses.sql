-- Every response with its resources, its links and its first problem.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body::JSON, NULL) END AS doc
    FROM fhir_responses
), opened AS (
    SELECT *, json_extract(doc, '$.link[*]') AS links,
        if(request_kind = 'read', [doc], [json_extract(e, '$.resource') FOR e IN json_extract(doc, '$.entry[*]')])
            AS resources
    FROM parsed
), judged AS (
    SELECT *, [json_extract(r, '$.resourceType') IS NOT DISTINCT FROM to_json(resource_type)
        AND coalesce(json_type(r, '$.id'), 'NULL') IN ('NULL', 'VARCHAR') FOR r IN resources] AS verdicts
    FROM opened
)
SELECT *, CASE
    WHEN lower(base_url[:8]) <> 'https://'
        OR NOT regexp_full_match(regexp_extract(base_url[9:], '^[^/?#]*'), '[^@]+') THEN 'BAD_BASE_URL'
    WHEN resource_type NOT IN ('Patient', 'Encounter', 'Observation') THEN 'TYPE_NOT_ALLOWED'
    WHEN request_kind = 'read' AND NOT regexp_full_match(coalesce(resource_id, ''), '[A-Za-z0-9.-]{1,64}')
        THEN 'BAD_ID'
    WHEN status_code >= 400 THEN 'HTTP_ERROR'
    WHEN coalesce(content_type, '') NOT LIKE '%json%' OR doc IS NULL THEN 'NOT_JSON'
    WHEN request_kind <> 'read' AND (
        json_extract_string(doc, '$.resourceType') IS DISTINCT FROM 'Bundle'
        OR json_type(doc, '$.type') NOT IN ('NULL', 'VARCHAR')
        OR json_type(doc, '$.entry') <> 'ARRAY'
        OR json_type(doc, '$.link') <> 'ARRAY'
        OR list_bool_or([json_type(r) IS DISTINCT FROM 'OBJECT' FOR r IN resources])
        OR list_bool_or([json_type(l, '$.relation') IS DISTINCT FROM 'VARCHAR'
            OR json_type(l, '$.url') IS DISTINCT FROM 'VARCHAR' FOR l IN links])
    ) THEN 'BAD_BUNDLE'
    WHEN list_contains(verdicts, false) THEN 'BAD_RESOURCE'
END AS problem
FROM judged
