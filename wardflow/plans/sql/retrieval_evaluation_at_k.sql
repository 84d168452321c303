-- uses: lexical_ranks, dense_ranks
WITH relevant AS (
    SELECT 'lexical' AS retriever, admission_type, place FROM lexical_ranks WHERE kind = 'type' AND id = admission_type
    UNION ALL
    SELECT 'vector', admission_type, place
    FROM dense_ranks JOIN search_requests USING (request_id)
    WHERE query_text = 'hospital admissions with admission type ' || admission_type
    QUALIFY request_id = min(request_id) OVER (PARTITION BY admission_type)
), limits AS (
    SELECT retriever, k::INT AS k FROM (VALUES ('lexical'), ('vector')) AS named (retriever), range(1, 21) AS upto (k)
), judged AS (
    SELECT retriever, k, count(*) FILTER (place <= k) AS hits, count(*) AS total, min(place) AS best,
        sum(if(place <= k, 1 / log2(place + 1), 0)) / sum(if(ideal <= k, 1 / log2(ideal + 1), 0)) AS ndcg
    FROM (SELECT *, row_number() OVER (PARTITION BY retriever, admission_type) AS ideal FROM relevant)
    JOIN limits USING (retriever)
    GROUP BY retriever, k, admission_type
)
SELECT retriever, k, count(hits) AS queries, avg(hits / k) AS precision_at_k, avg(hits / total) AS recall_at_k,
    avg((best <= k)::INT / best) AS mrr, avg(ndcg) AS ndcg_at_k
FROM limits LEFT JOIN judged USING (retriever, k)
GROUP BY retriever, k
