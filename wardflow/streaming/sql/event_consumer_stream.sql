-- uses: typed_events, event_delivery_outcomes
SELECT message_id, typed_events.event_id, correlation_id, event_type, occurred_at, subject_id, hadm_id,
    attempt AS attempts, payload
FROM typed_events JOIN event_delivery_outcomes USING (message_id)
WHERE outcome = 'handled'
