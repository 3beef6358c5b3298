-- The archived lines with their kind and their unquoted fields.
SELECT line_id, file_name, line,
       regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){27}') AS is_well_formed,
       CASE WHEN line_id = min(line_id) OVER (PARTITION BY file_name) THEN 'header'
            WHEN line = '' THEN 'blank'
            WHEN is_well_formed THEN 'record'
            ELSE 'malformed' END AS kind,
       [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
FROM feed_lines
