-- uses: fhir_resource_upsert
WITH found AS (
    SELECT *, [if(json_type(resource, path) = 'VARCHAR', resource ->> path, NULL) FOR path IN
        ['$.gender', '$.birthDate', '$.subject.reference', '$.period.start', '$.period.end', '$.effectiveDateTime']] AS t
    FROM fhir_resource_upsert
), typed AS (
    SELECT server, resource_type AS kind, t[1] AS sex, t[2] AS born, t[4] AS began, t[5] AS ended, t[6] AS seen,
        regexp_extract(t[3], '/([A-Za-z0-9.-]{1,64})$', 1) AS named,
        CASE WHEN kind = 'Patient' THEN resource_id
            WHEN named <> '' AND t[3] IN ('Patient/' || named, server || '/Patient/' || named) THEN named END AS patient_id
    FROM found
)
SELECT server, patient_id, bool_or(kind = 'Patient') AS has_patient,
    any_value(sex) FILTER (kind = 'Patient') AS gender, any_value(born) FILTER (kind = 'Patient') AS birth_date,
    count(*) FILTER (kind = 'Encounter') AS encounters, count(*) FILTER (kind = 'Observation') AS observations,
    min(read_time(began)) FILTER (kind = 'Encounter') AS first_encounter_at,
    max(read_time(ended)) FILTER (kind = 'Encounter') AS latest_encounter_end,
    max(read_time(seen)) FILTER (kind = 'Observation') AS last_observed_at
FROM typed
WHERE patient_id IS NOT NULL
GROUP BY server, patient_id
