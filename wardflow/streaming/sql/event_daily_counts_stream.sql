-- uses: event_consumer_stream
SELECT timezone('UTC', occurred_at)::DATE AS event_day, event_type, count(*) AS events,
    count(DISTINCT subject_id) AS patients,
    count(*) FILTER (timezone('UTC', received_at)::DATE > timezone('UTC', occurred_at)::DATE) AS arrived_later
FROM event_consumer_stream JOIN clinical_events USING (message_id)
GROUP BY ALL
