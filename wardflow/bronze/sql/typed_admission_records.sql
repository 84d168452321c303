-- The records of the well-formed admission files, without the run's id and time.
-- uses: file_lines
WITH lines AS (
    SELECT file_id, file_path, sha256(content) AS digest, record_number, [nullif(x, '') FOR x IN fields] AS f
    FROM file_lines JOIN source_files USING (file_id)
    WHERE dataset = 'admissions'
), loaded AS (
    SELECT * FROM lines
    QUALIFY bool_and(len(f) = 16 AND if(
        record_number = 0,
        lower(array_to_string(f, ' ')) = 'subject_id hadm_id admittime dischtime deathtime admission_type'
            || ' admit_provider_id admission_location discharge_location insurance language marital_status'
            || ' race edregtime edouttime hospital_expire_flag',
        list_bool_and([x IS NULL OR regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL
            FOR x IN [f[1], f[2], f[16]]]) AND (f[16] IS NULL OR try_cast(f[16] AS INT) IS NOT NULL)
    )) OVER (PARTITION BY file_id)
)
SELECT file_id, record_number, f[1]::BIGINT AS subject_id, f[2]::BIGINT AS hadm_id, f[3] AS admittime,
    f[4] AS dischtime, f[5] AS deathtime, f[6] AS admission_type, f[7] AS admit_provider_id,
    f[8] AS admission_location, f[9] AS discharge_location, f[10] AS insurance, f[11] AS language,
    f[12] AS marital_status, f[13] AS race, f[14] AS edregtime, f[15] AS edouttime,
    f[16]::INT AS hospital_expire_flag, string_split(file_path, '/')[-1] AS source_file,
    digest AS source_sha256
FROM loaded
WHERE record_number > 0
