-- The usable vectors of stays and of requests, at unit length.
WITH given (kind, id, hadm_id, vector) AS (
    SELECT 'stay', vector_id, hadm_id, embedding::DOUBLE[] FROM admission_vectors
    UNION ALL SELECT 'request', request_id, NULL, query_vector::DOUBLE[] FROM search_requests
), measured AS (
    SELECT *, sqrt(list_sum([x * x FOR x IN vector])) AS norm
    FROM given
    WHERE len(vector) = 32 AND len([x FOR x IN vector IF isfinite(x)]) = 32
)
SELECT kind, id, hadm_id, norm, [x / norm FOR x IN vector] AS unit FROM measured WHERE norm > 0
