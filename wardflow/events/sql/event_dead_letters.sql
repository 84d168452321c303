-- uses: event_delivery_outcomes
SELECT message_id, topic AS source_topic, 'invalid' AS failure_type,
    array_to_string(reasons, ',') AS failure_message, 1 AS attempts, received_at AS failed_at,
    NULL AS event_id, NULL AS event_type, NULL AS subject_id, body AS raw_body
FROM checked_messages
WHERE len(reasons) > 0
UNION ALL
SELECT message_id, topic, if(handler_fault = 'rejected', 'permanent', 'exhausted'), handler_fault, attempt,
    received_at, judged.event_id, event_type, subject_id, body
FROM checked_messages JOIN event_delivery_outcomes AS judged USING (message_id)
WHERE outcome = 'dead_letter'
