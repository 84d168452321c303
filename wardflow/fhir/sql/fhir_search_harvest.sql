-- uses: page_visits, fhir_bundle_entries
WITH succeeded AS (
    FROM page_visits
    WHERE page_number <= 5
    WINDOW walk AS (PARTITION BY search_id)
    QUALIFY coalesce(max(ending) OVER walk = 'COMPLETE', count(*) OVER walk = 5)
)
SELECT search_id, page_number, entry_number, found_type AS resource_type, resource_id, resource
FROM succeeded JOIN fhir_bundle_entries USING (response_id)
