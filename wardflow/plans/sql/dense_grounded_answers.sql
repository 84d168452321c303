-- uses: dense_search
WITH evidence AS (
    SELECT request_id, list(text ORDER BY hit_rank) AS texts, arg_min(score, hit_rank) AS top_score,
        list(struct_pack(document_id, source, subject_id, hadm_id, admission_type) ORDER BY hit_rank) AS cited
    FROM dense_search JOIN admission_documents USING (document_id, subject_id, hadm_id)
    WHERE score >= 0.2
    GROUP BY request_id
)
SELECT request_id, texts IS NOT NULL AS grounded,
    if(grounded, 'Relevant indexed evidence: ' || array_to_string(texts[1:3], ' '),
        'Insufficient indexed evidence to answer this question.') AS answer,
    coalesce(cited, []) AS citations, top_score, if(grounded, query_text, NULL) AS query
FROM search_requests JOIN search_request_check USING (request_id) LEFT JOIN evidence USING (request_id)
WHERE search_valid AND request_id IN (SELECT id FROM unit_vectors WHERE kind = 'request')
