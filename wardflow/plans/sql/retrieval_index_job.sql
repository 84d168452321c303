-- uses: dense_ranks
WITH relevant AS (
    SELECT admission_type, place, row_number() OVER (PARTITION BY request_id) AS ideal
    FROM dense_ranks JOIN search_requests USING (request_id)
    WHERE query_text = 'hospital admissions with admission type ' || admission_type
    QUALIFY request_id = min(request_id) OVER (PARTITION BY admission_type)
), judged AS (
    SELECT count(*) FILTER (place <= 5) AS hits, count(*) AS total, min(place) AS best,
        sum(if(place <= 5, 1 / log2(place + 1), 0)) / sum(if(ideal <= 5, 1 / log2(ideal + 1), 0)) AS ndcg
    FROM relevant
    GROUP BY admission_type
)
SELECT (SELECT count(*) FROM dense_index) AS documents, 32 AS dimensions, count(*) AS queries,
    avg(hits / 5) AS precision_at_5, avg(hits / total) AS recall_at_5,
    avg(if(best <= 5, 1 / best, 0)) AS mrr, avg(ndcg) AS ndcg_at_5
FROM judged
