-- uses: registry_ingest
WITH contents AS (
    FROM source_files JOIN registry_ingest USING (file_id, dataset)
    WHERE status = 'SUCCESS'
    QUALIFY row_number() OVER (PARTITION BY dataset, content ORDER BY delivered_at, file_id) = 1
)
SELECT file_id, dataset, delivered_at, row_number() OVER history AS version, sha256(content) AS sha256,
    records_processed, (sum(records_processed) OVER history)::BIGINT AS total_records
FROM contents
WINDOW history AS (PARTITION BY dataset ORDER BY delivered_at, file_id)
