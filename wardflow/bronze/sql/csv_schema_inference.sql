-- uses: registry_ingest
WITH named AS (
    SELECT file_id, dataset, fields AS header, unnest(list_distinct(fields)) AS column_name
    FROM file_lines JOIN registry_ingest USING (file_id)
    WHERE record_number = 0 AND status = 'SUCCESS'
), cells AS (
    SELECT file_id, dataset, column_name,
        if(record_number > 0, nullif(fields[list_position(header, column_name)], ''), NULL) AS text
    FROM named JOIN file_lines USING (file_id)
    WHERE column_name <> ''
), counted AS (
    SELECT dataset, column_name, count(DISTINCT file_id) AS files, count(text) AS filled_values,
        count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '[+-]?[0-9]+')) AS integer_values,
        count(*) FILTER (regexp_full_match(text, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')) AS number_values,
        count(read_time(text)) AS time_values
    FROM cells
    GROUP BY ALL
)
SELECT *, CASE
    WHEN filled_values = 0 THEN 'string'
    WHEN integer_values = filled_values THEN 'bigint'
    WHEN number_values = filled_values THEN 'double'
    WHEN time_values = filled_values THEN 'timestamp'
    ELSE 'string'
END AS inferred_type
FROM counted
