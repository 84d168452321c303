-- uses: lexical_search, dense_search
SELECT retriever, request_id, hit_rank, document_id, text, score,
    struct_pack(source, subject_id, hadm_id, admission_type) AS metadata
FROM (SELECT 'lexical' AS retriever, * FROM lexical_search UNION ALL SELECT 'vector', * FROM dense_search)
JOIN admission_documents USING (document_id, subject_id, hadm_id)
