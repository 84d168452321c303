-- The unit-length weights of every text's known terms.
-- uses: term_statistics
SELECT kind, id, term, term_count,
    term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY kind, id)) AS weight
FROM text_terms JOIN term_statistics USING (term)
