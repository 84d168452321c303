-- uses: lexical_ranks
SELECT admission_type, count(*) AS relevant, (count(*) FILTER (place <= 5))::INT AS hits,
    hits / 5 AS precision_at_5, hits / relevant AS recall_at_5,
    if(hits > 0, 1 / min(place), 0) AS reciprocal_rank,
    sum(if(place <= 5, 1 / log2(place + 1), 0)) / sum(if(ideal <= 5, 1 / log2(ideal + 1), 0)) AS ndcg_at_5
FROM (
    SELECT *, row_number() OVER (PARTITION BY id) AS ideal
    FROM lexical_ranks
    WHERE kind = 'type' AND id = admission_type
)
GROUP BY admission_type
