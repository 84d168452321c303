-- uses: checked_responses
WITH entries AS (
    SELECT response_id, call_id, generate_subscripts(resources, 1)::INT AS entry_number,
        unnest(resources) AS r, unnest(verdicts) AS accepted
    FROM checked_responses
    WHERE request_kind <> 'read' AND coalesce(problem, 'BAD_RESOURCE') = 'BAD_RESOURCE'
)
SELECT response_id, entry_number, call_id,
    if(json_type(r, '$.resourceType') = 'VARCHAR', json_extract_string(r, '$.resourceType'), NULL) AS found_type,
    if(json_type(r, '$.id') = 'VARCHAR', json_extract_string(r, '$.id'), NULL) AS resource_id,
    accepted, regexp_full_match(coalesce(resource_id, ''), '[A-Za-z0-9.-]{1,64}') AS id_valid,
    r::VARCHAR AS resource
FROM entries
