-- uses: file_lines
WITH required (dataset, names) AS (
    VALUES ('patients', ['subject_id', 'gender', 'anchor_age', 'anchor_year']),
        ('admissions', ['subject_id', 'hadm_id', 'admittime', 'dischtime', 'admission_type']),
        ('diagnoses_icd', ['subject_id', 'hadm_id', 'icd_code', 'icd_version']),
        ('procedures_icd', ['subject_id', 'hadm_id', 'icd_code']),
        ('labevents', ['subject_id', 'labevent_id', 'itemid', 'charttime']),
        ('prescriptions', ['subject_id', 'hadm_id', 'starttime', 'drug'])
), headers AS (
    SELECT file_id, dataset, coalesce(fields, []) AS header
    FROM source_preflight LEFT JOIN (FROM file_lines WHERE record_number = 0) USING (file_id)
    WHERE problem IS NULL
)
SELECT file_id, dataset, len(header)::INT AS column_count,
    list_sort([name FOR name IN names IF NOT list_contains(header, name)]) AS missing_columns,
    list_has_all(header, names) AS passed
FROM headers JOIN required USING (dataset)
