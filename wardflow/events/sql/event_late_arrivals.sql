-- uses: typed_events
WITH arrivals AS (
    SELECT *, floor(epoch(received_at) / 3600)::BIGINT AS hour FROM typed_events
), judged AS (
    SELECT message_id, event_id, occurred_at, to_timestamp(hour * 3600) AS arrival_hour,
        max(occurred_at) OVER (ORDER BY hour RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 1 HOUR AS horizon
    FROM arrivals
)
SELECT *, (epoch_us(horizon) - epoch_us(occurred_at)) // 1000000 AS seconds_late
FROM judged
WHERE occurred_at < horizon
