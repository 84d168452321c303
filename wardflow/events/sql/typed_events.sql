-- uses: checked_messages
SELECT message_id, topic, received_at, event_id, correlation_id, event_type,
    coalesce(sent_time, received_at) AS occurred_at, subject_id, hadm_id, '1.0' AS schema_version, payload
FROM checked_messages
WHERE len(reasons) = 0
