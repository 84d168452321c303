-- uses: fhir_bundle_entries, fhir_resource_reads
WITH found AS (
    SELECT response_id, entry_number, resource_id AS id, resource FROM fhir_bundle_entries WHERE accepted AND id_valid
    UNION ALL
    SELECT response_id, 1, returned_id, resource FROM fhir_resource_reads WHERE id_matches
)
SELECT rtrim(base_url, '/') AS server, resource_type, id AS resource_id, response_id, entry_number, fetched_at,
    min(fetched_at) OVER same AS first_fetched_at, count(*) OVER same AS copies, resource
FROM found JOIN fhir_responses USING (response_id)
WINDOW same AS (PARTITION BY rtrim(base_url, '/'), resource_type, id)
QUALIFY row_number() OVER (same ORDER BY fetched_at DESC, response_id DESC, entry_number DESC) = 1
