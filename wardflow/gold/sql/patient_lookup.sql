-- uses: patient_360
SELECT request_id, asked.subject_id, known.subject_id IS NOT NULL AS found, known.* EXCLUDE (subject_id)
FROM scoring_requests AS asked LEFT JOIN patient_360 AS known ON asked.subject_id = known.subject_id
WHERE asked.subject_id IS NOT NULL
