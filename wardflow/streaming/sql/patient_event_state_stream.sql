-- uses: event_consumer_stream
SELECT subject_id, count(*) FILTER (event_type = 'admission.created') AS admissions_created,
    count(*) FILTER (event_type = 'lab.observed') AS labs_observed,
    count(*) FILTER (event_type = 'prediction.requested') AS predictions_requested,
    min(occurred_at) AS first_event_at, max(occurred_at) AS last_event_at,
    last(hadm_id ORDER BY occurred_at, message_id)
        FILTER (event_type = 'admission.created' AND hadm_id IS NOT NULL) AS latest_hadm_id
FROM event_consumer_stream
GROUP BY ALL
