-- uses: admission_documents, unit_vectors
SELECT document_id, hadm_id, subject_id, admission_type, id AS vector_id, norm, unit AS embedding
FROM admission_documents JOIN unit_vectors USING (hadm_id)
QUALIFY id = max(id) OVER (PARTITION BY hadm_id)
