-- Every message with its typed fields and the names of the fields that break the event contract.
WITH objects AS (
    SELECT message_id, body FROM clinical_events WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), members AS (
    SELECT message_id, key, arg_max(coalesce(value::VARCHAR, 'null'), id) AS text
    FROM objects, json_each(body)
    GROUP BY ALL
), sent AS (
    SELECT message_id, map_from_entries(list((key, text))) AS m, list(key) AS names FROM members GROUP BY ALL
), texts AS (
    SELECT *, regexp_extract(m['occurred_at'], '^"(.*)"$', 1) AS time_text,
        try_cast(regexp_extract(m['occurred_at'], '^([0-9]+)([.]0+)?$', 1) AS BIGINT) AS seconds,
        [try_cast(regexp_extract(replace(m[name], '"urn:uuid:', '"'), '^"(.*)"$', 1) AS UUID)::VARCHAR
            || if(regexp_full_match(m[name],
                '"([[:xdigit:]]{32}|(urn:uuid:)?[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12})"'), '', NULL)
            FOR name IN ['event_id', 'correlation_id']] AS uuids,
        [nullif(try_cast(regexp_extract(m[name], '^"?([0-9]+)([.]0+)?"?$', 1) AS BIGINT), 0)
            FOR name IN ['subject_id', 'hadm_id']] AS numbers
    FROM clinical_events LEFT JOIN sent USING (message_id)
), typed AS (
    SELECT *, uuids[1] AS event_id, uuids[2] AS correlation_id,
        regexp_extract(m['event_type'], '^"(.*)"$', 1) AS event_type,
        CASE WHEN seconds <= 20000000000 THEN to_timestamp(seconds) ELSE read_time(time_text) END AS sent_time,
        numbers[1] AS subject_id, numbers[2] AS hadm_id, m['payload'] AS payload
    FROM texts
)
SELECT *, if(message_id NOT IN (SELECT message_id FROM objects), ['body'], list_sort(list_distinct([
    if(m['event_id'] IS NULL OR event_id IS NOT NULL, NULL, 'event_id'),
    if(m['correlation_id'] IS NULL OR correlation_id IS NOT NULL, NULL, 'correlation_id'),
    if(event_type IN ('admission.created', 'lab.observed', 'prediction.requested'), NULL, 'event_type'),
    if(m['occurred_at'] IS NULL OR sent_time IS NOT NULL, NULL, 'occurred_at'),
    if(subject_id IS NOT NULL, NULL, 'subject_id'),
    if(coalesce(m['hadm_id'], 'null') = 'null' OR hadm_id IS NOT NULL, NULL, 'hadm_id'),
    if(coalesce(m['schema_version'], '"1.0"') = '"1.0"', NULL, 'schema_version'),
    if(starts_with(payload, '{'), NULL, 'payload'),
    if(NOT list_has_all(['event_id', 'correlation_id', 'event_type', 'occurred_at', 'subject_id', 'hadm_id',
        'schema_version', 'payload'], names), 'unknown_field', NULL)
]))) AS reasons
FROM typed
