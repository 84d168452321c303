-- uses: typed_events
WITH RECURSIVE passed (event_id, message_id, received_at) AS (
    SELECT event_id, arg_min(message_id, (received_at, message_id)), min(received_at)
    FROM typed_events
    GROUP BY event_id
    UNION ALL
    SELECT later.event_id, arg_min(later.message_id, (later.received_at, later.message_id)), min(later.received_at)
    FROM passed JOIN typed_events AS later
        ON later.event_id = passed.event_id AND later.received_at >= passed.received_at + INTERVAL 24 HOUR
    GROUP BY later.event_id
)
SELECT message_id, event_id, event_type, subject_id, received_at
FROM typed_events
WHERE event_id IS NULL OR message_id IN (SELECT message_id FROM passed)
