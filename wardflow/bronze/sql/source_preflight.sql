SELECT file_id, dataset, strlen(content) AS size_bytes, sha256(content) AS sha256, CASE
    WHEN dataset NOT IN ('patients', 'admissions', 'diagnoses_icd', 'procedures_icd', 'labevents', 'prescriptions')
        THEN 'UNKNOWN_DATASET'
    WHEN starts_with(file_path, '/') OR list_contains(string_split(file_path, '/'), '..') THEN 'UNSAFE_PATH'
    WHEN content IS NULL THEN 'MISSING'
    WHEN content = '' THEN 'EMPTY'
END AS problem
FROM source_files
