-- uses: silver_patients, admission_summary_stream
SELECT * EXCLUDE (src_seq, ingested_at)
FROM silver_patients LEFT JOIN admission_summary_stream USING (subject_id)
