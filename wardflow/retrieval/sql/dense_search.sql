-- uses: dense_ranks, search_request_check
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY place))::INT AS hit_rank,
    document_id, hadm_id, found.subject_id, score
FROM search_requests AS asked
JOIN search_request_check USING (request_id)
JOIN dense_ranks AS found USING (request_id)
WHERE search_valid AND place <= 10 * effective_limit::BIGINT
    AND (asked.subject_id IS NULL OR asked.subject_id = found.subject_id)
QUALIFY hit_rank <= effective_limit
