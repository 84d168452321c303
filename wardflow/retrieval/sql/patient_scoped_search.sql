-- uses: lexical_ranks, search_request_check
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY place))::INT AS hit_rank,
    document_id, hadm_id, found.subject_id, score
FROM search_requests AS asked
JOIN search_request_check USING (request_id)
JOIN lexical_ranks AS found ON kind = 'request' AND id = request_id::VARCHAR
WHERE search_valid AND asked.subject_id = found.subject_id
QUALIFY hit_rank <= effective_limit
