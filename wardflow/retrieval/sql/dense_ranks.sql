-- By brute force, every indexed document's cosine and rank for every request with a usable vector.
-- uses: dense_index
WITH scored AS (
    SELECT id AS request_id, document_id, found.hadm_id, subject_id, admission_type,
        list_dot_product(unit, embedding) AS score
    FROM unit_vectors CROSS JOIN dense_index AS found
    WHERE kind = 'request'
)
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, hadm_id) AS place FROM scored
