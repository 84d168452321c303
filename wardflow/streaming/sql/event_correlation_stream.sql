-- uses: event_consumer_stream
WITH partners AS (
    FROM event_consumer_stream
    WHERE event_type = 'admission.created'
    QUALIFY row_number() OVER (PARTITION BY correlation_id ORDER BY occurred_at, message_id) = 1
)
SELECT asked.message_id, correlation_id, asked.subject_id, asked.occurred_at AS requested_at,
    partners.message_id AS admission_message_id, partners.occurred_at AS admitted_at,
    asked.subject_id = partners.subject_id AS same_subject
FROM event_consumer_stream AS asked LEFT JOIN partners USING (correlation_id)
WHERE asked.event_type = 'prediction.requested'
