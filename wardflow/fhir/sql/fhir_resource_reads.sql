-- uses: checked_responses
SELECT response_id, resource_type, resource_id AS requested_id, problem IS NULL AS ok, problem,
    if(ok, json_extract_string(doc, '$.id'), NULL) AS returned_id,
    if(ok, returned_id IS NOT DISTINCT FROM resource_id, NULL) AS id_matches,
    if(ok, body, NULL) AS resource
FROM checked_responses
WHERE request_kind = 'read'
