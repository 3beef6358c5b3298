-- The archived records as lists of cells, with nulls for missing ones, and their file's header.
WITH lines AS {{csv_lines}}
SELECT record.line_id, file_name, header.fields AS header,
       [nullif(nullif(field, ''), '\N') FOR field IN record.fields] AS cells
FROM lines record JOIN lines header USING (file_name)
WHERE record.kind = 'record' AND header.kind = 'header'
