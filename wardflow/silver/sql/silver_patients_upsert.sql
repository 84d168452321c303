-- uses: judged_patients
WITH standing AS (
    SELECT src_seq, subject_id, ingested_at,
        to_json([gender, anchor_age::VARCHAR, anchor_year::VARCHAR, anchor_year_group, dod]) AS content
    FROM judged_patients
    WHERE rejection_reason IS DISTINCT FROM 'INVALID_PATIENT_DOMAIN'
    QUALIFY src_seq = max(src_seq) OVER (PARTITION BY subject_id, ingested_at)
), compared AS (
    SELECT src_seq, content, lag(content) OVER (PARTITION BY subject_id ORDER BY ingested_at) AS stored
    FROM standing
), deliveries AS (
    SELECT ingested_at, count(*) AS received,
        count(*) FILTER (rejection_reason = 'INVALID_PATIENT_DOMAIN') AS invalid,
        count(*) FILTER (rejection_reason = 'DUPLICATE_SUBJECT_ID' AND content IS NULL) AS superseded,
        count(*) FILTER (content IS NOT NULL AND stored IS NULL) AS inserted,
        count(*) FILTER (content <> stored) AS updated,
        count(*) FILTER (content = stored) AS unchanged
    FROM judged_patients LEFT JOIN compared USING (src_seq)
    GROUP BY ALL
)
SELECT *, (sum(inserted) OVER (ORDER BY ingested_at))::BIGINT AS table_rows FROM deliveries
