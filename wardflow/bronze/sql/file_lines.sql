-- The fields of each line of the files that pass preflight. The header is record 0.
-- uses: source_preflight
WITH texts AS (
    SELECT file_id, regexp_split_to_array(content, '\r?\n') AS lines
    FROM source_files JOIN source_preflight USING (file_id)
    WHERE problem IS NULL
), numbered AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY place) - 1 AS record_number,
    [if(regexp_full_match(field, '".*"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1)] AS fields
FROM numbered
WHERE trim(line, ' ') <> ''
