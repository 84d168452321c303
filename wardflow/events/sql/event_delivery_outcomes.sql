-- uses: checked_messages
WITH keyed AS (
    SELECT *, coalesce(if(len(reasons) = 0, event_id, NULL), message_id::VARCHAR) AS event FROM checked_messages
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY event ORDER BY received_at, message_id) AS n FROM keyed
), closed AS (
    SELECT *, least(10, min(n) FILTER (coalesce(handler_fault, 'rejected') = 'rejected')
        OVER (PARTITION BY event)) AS closing
    FROM numbered
)
SELECT message_id, if(len(reasons) = 0, event_id, NULL) AS event_id, CASE
    WHEN len(reasons) > 0 THEN 'invalid'
    WHEN n < closing THEN 'retry'
    WHEN n > closing THEN 'duplicate'
    WHEN handler_fault IS NULL THEN 'handled'
    ELSE 'dead_letter'
END AS outcome, if(len(reasons) = 0 AND n <= closing, n::INT, NULL) AS attempt
FROM closed
