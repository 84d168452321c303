-- uses: event_delivery_outcomes
SELECT message_id, judged.event_id, topic, event_type, subject_id, handler_fault AS last_fault,
    (count(*) OVER event)::INT AS attempts, (10 - count(*) OVER event)::INT AS attempts_left,
    min(received_at) OVER event AS first_failed_at, max(received_at) OVER event AS last_failed_at
FROM checked_messages JOIN event_delivery_outcomes AS judged USING (message_id)
WINDOW event AS (PARTITION BY coalesce(judged.event_id, message_id::VARCHAR))
QUALIFY bool_and(outcome = 'retry') OVER event AND attempt = attempts
