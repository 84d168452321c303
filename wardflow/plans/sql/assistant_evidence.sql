-- What the assistant cites for each question that it accepts, and what it knows of the patient.
-- uses: lexical_ranks, search_request_check, patient_360
SELECT request_id, asked.subject_id, admission_count,
    coalesce((list(hadm_id ORDER BY place) FILTER (score >= 0.2))[1:5], []) AS cited
FROM search_requests AS asked
JOIN search_request_check USING (request_id)
LEFT JOIN patient_360 AS person ON person.subject_id = asked.subject_id
LEFT JOIN (FROM lexical_ranks WHERE kind = 'request' AND place <= 50) AS found
    ON id = request_id::VARCHAR AND found.subject_id = coalesce(asked.subject_id, found.subject_id)
WHERE agent_valid
GROUP BY request_id, asked.subject_id, admission_count
