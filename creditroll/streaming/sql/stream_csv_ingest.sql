SELECT file_name, count(tconst) AS staged_rows, count(*) - count(tconst) AS quarantined_rows,
       count(DISTINCT tconst) AS titles
FROM (SELECT file_name, if(kind = 'record' AND fields[8] LIKE 'tt%', fields[8], NULL) AS tconst
      FROM {{csv_lines}} WHERE kind IN ('record', 'malformed'))
GROUP BY file_name
