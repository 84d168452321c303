-- uses: text_terms
SELECT term, count(*) AS document_frequency, sum(term_count)::BIGINT AS occurrences,
    ln((1 + (SELECT count(*) FROM admission_documents)) / (1 + count(*))) + 1 AS idf
FROM text_terms
WHERE kind = 'document'
GROUP BY term
