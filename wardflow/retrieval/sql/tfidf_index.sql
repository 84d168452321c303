-- uses: term_weights
SELECT id AS document_id, term, term_count, weight FROM term_weights WHERE kind = 'document'
