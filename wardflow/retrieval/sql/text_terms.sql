-- How often each term occurs in each document, search request and question about a type.
-- uses: admission_documents
WITH texts (kind, id, text) AS (
    SELECT 'document', document_id, text FROM admission_documents
    UNION SELECT 'request', request_id::VARCHAR, query_text FROM search_requests
    UNION SELECT 'type', admission_type, 'hospital admissions with admission type ' || admission_type
    FROM admission_documents
), worded AS (
    SELECT kind, id, regexp_extract_all(lower(text), '[\pL\pN_]{2,}') AS words FROM texts
), terms AS (
    SELECT kind, id, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
    FROM worded
)
SELECT kind, id, term, count(*)::INT AS term_count FROM terms GROUP BY ALL
