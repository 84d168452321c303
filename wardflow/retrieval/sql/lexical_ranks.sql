-- By brute force, every document's lexical score and rank for every request and every question about a type.
-- uses: tfidf_index
WITH questions (kind, id) AS (
    SELECT 'request', request_id::VARCHAR FROM search_requests
    UNION SELECT 'type', admission_type FROM admission_documents WHERE admission_type IS NOT NULL
), shared AS (
    SELECT kind, id, document_id, sum(asked.weight * found.weight) AS product
    FROM term_weights AS asked JOIN tfidf_index AS found USING (term)
    WHERE kind <> 'document'
    GROUP BY ALL
)
SELECT kind, id, document_id, hadm_id, subject_id, admission_type, coalesce(product, 0) AS score,
    row_number() OVER (PARTITION BY kind, id ORDER BY round(coalesce(product, 0), 9) DESC, hadm_id) AS place
FROM questions CROSS JOIN admission_documents LEFT JOIN shared USING (kind, id, document_id)
